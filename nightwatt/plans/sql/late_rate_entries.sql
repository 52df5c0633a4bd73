SELECT r.um_location_id, r.um_equipment_id, r.um_connect_seq, r.umtar1, r.modified_at,
       (SELECT max(o.um_connect_seq) FROM rate_history o
        WHERE lower(left(o.um_equipment_id, 2)) = 'zz'
          AND lower(rtrim(o.um_equipment_id)) = lower(rtrim(r.um_equipment_id))
          AND o.um_connect_seq > r.um_connect_seq AND o.modified_at < r.modified_at) AS overtaken_by
FROM rate_history r
WHERE lower(left(r.um_equipment_id, 2)) = 'zz'
  AND EXISTS (SELECT 1 FROM rate_history o
              WHERE lower(left(o.um_equipment_id, 2)) = 'zz'
                AND lower(rtrim(o.um_equipment_id)) = lower(rtrim(r.um_equipment_id))
                AND o.um_connect_seq > r.um_connect_seq AND o.modified_at < r.modified_at)

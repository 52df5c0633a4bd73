SELECT equipment_key, connect_seq, rate1 FROM (
    SELECT lower(rtrim(h.equipment_id)) AS equipment_key, h.connect_seq, h.rate1,
           row_number() OVER (PARTITION BY lower(rtrim(h.equipment_id)) ORDER BY h.connect_seq DESC, h.rate1 DESC NULLS LAST) AS rn
    FROM timed_history h
    WHERE h.modified_at <= TIMESTAMP '{as_of}'
      AND EXISTS (SELECT 1 FROM active a WHERE lower(rtrim(a.location_id)) = lower(rtrim(h.location_id))
                                          AND lower(rtrim(a.equipment_id)) = lower(rtrim(h.equipment_id)))
) x WHERE rn = 1

SELECT equipment_key, sum(n) AS connections,
       list(location_id ORDER BY first_date ASC NULLS LAST, location_id) AS locations,
       bool_or(act) AS active_now
FROM (SELECT lower(rtrim(equipment_id)) AS equipment_key, location_id, count(*) AS n,
             min(connection_date) AS first_date,
             bool_or(coalesce(lower(rtrim(connection_status)) = 'active', false)) AS act
      FROM raw_connections GROUP BY 1, 2) t
GROUP BY equipment_key

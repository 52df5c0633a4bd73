SELECT location_id, count(*) AS connections, count(DISTINCT lower(rtrim(equipment_id))) AS equipment,
       CAST(sum(fixed_mult) AS BIGINT) AS lights, count(*) FILTER (WHERE fixed_mult IS NULL) AS null_lights
FROM active GROUP BY location_id

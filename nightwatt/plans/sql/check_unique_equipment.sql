SELECT lower(rtrim(equipment_id)) AS equipment_key, count(*) AS occurrences
FROM raw_equipment WHERE equipment_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1

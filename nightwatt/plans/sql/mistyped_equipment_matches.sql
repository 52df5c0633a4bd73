SELECT u.equipment_key, e.equipment_id AS candidate_id, e.equip_class,
       EXISTS (SELECT 1 FROM raw_connections c
               WHERE lower(rtrim(c.equipment_id)) = lower(rtrim(e.equipment_id))) AS candidate_connected
FROM (SELECT DISTINCT lower(rtrim(equipment_id)) AS equipment_key FROM active a
      WHERE NOT EXISTS (SELECT 1 FROM raw_equipment e WHERE lower(rtrim(e.equipment_id)) = lower(rtrim(a.equipment_id)))) u
JOIN raw_equipment e ON levenshtein(u.equipment_key, lower(rtrim(e.equipment_id))) = 1

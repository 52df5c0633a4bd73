SELECT equipment_id, equip_class FROM raw_equipment e
WHERE NOT EXISTS (SELECT 1 FROM raw_connections c WHERE lower(rtrim(c.equipment_id)) = lower(rtrim(e.equipment_id)))

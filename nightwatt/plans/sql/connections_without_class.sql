SELECT location_id, equipment_id, connection_status, fixed_mult FROM active a
WHERE NOT EXISTS (SELECT 1 FROM raw_equipment e WHERE lower(rtrim(e.equipment_id)) = lower(rtrim(a.equipment_id)))

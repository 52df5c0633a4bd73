SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'raw_connections' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL) AS failures FROM raw_connections
UNION ALL SELECT 'raw_connections', 'equipment_id', count(*) FILTER (WHERE equipment_id IS NULL) FROM raw_connections
UNION ALL SELECT 'raw_equipment', 'equipment_id', count(*) FILTER (WHERE equipment_id IS NULL) FROM raw_equipment
UNION ALL SELECT 'raw_rate_history', 'equipment_id', count(*) FILTER (WHERE equipment_id IS NULL) FROM raw_rate_history
) t

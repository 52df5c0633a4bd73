SELECT 'raw_connections' AS table_name, count(*) AS row_count FROM raw_connections
UNION ALL SELECT 'raw_equipment', count(*) FROM raw_equipment
UNION ALL SELECT 'raw_rate_history', count(*) FROM raw_rate_history

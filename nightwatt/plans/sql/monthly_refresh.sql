SELECT 'raw_connections' AS table_name, count(*) AS row_count FROM raw_connections
UNION ALL SELECT 'raw_equipment', count(*) FROM raw_equipment
UNION ALL SELECT 'raw_rate_history', count(*) FROM raw_rate_history
UNION ALL SELECT 'seed_rate_wattage', count(*) FROM rate_wattage
UNION ALL SELECT 'seed_darkness_daily', count(*) FROM darkness_daily
UNION ALL SELECT 'seed_street_lights', count(*) FROM street_lights
UNION ALL SELECT 'rental_mart', count(*) FROM rental_mart
UNION ALL SELECT 'street_mart', count(*) FROM street_mart

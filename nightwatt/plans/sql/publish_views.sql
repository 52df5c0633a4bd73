SELECT 'stg_connections' AS view_name, 'staging' AS layer, count(*) AS row_count FROM raw_connections
UNION ALL SELECT 'stg_equipment', 'staging', count(*) FROM raw_equipment
UNION ALL SELECT 'stg_rate_history', 'staging', count(*) FROM raw_rate_history
UNION ALL SELECT 'stg_rate_wattage', 'staging', count(*) FROM rate_wattage
UNION ALL SELECT 'stg_darkness_daily', 'staging', count(*) FROM darkness_daily
UNION ALL SELECT 'stg_street_lights', 'staging', count(*) FROM street_lights
UNION ALL SELECT 'connection_info', 'intermediate', count(*) FROM connection_info
UNION ALL SELECT 'monthly_darkness', 'intermediate', count(*) FROM monthly_darkness
UNION ALL SELECT 'rental_monthly_kwh', 'intermediate', count(*) FROM rental_tall
UNION ALL SELECT 'street_monthly_kwh', 'intermediate', count(*) FROM street_tall

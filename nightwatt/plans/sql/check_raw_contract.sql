SELECT * FROM (
    SELECT 'raw_connections' AS table_name, 'not_null' AS rule, 'location_id' AS column_name,
           count(*) FILTER (WHERE location IS NULL) AS failures, 'error' AS severity FROM lit_connections
    UNION ALL SELECT 'raw_connections', 'not_null', 'equipment_id', count(*) FILTER (WHERE equipment IS NULL), 'error' FROM lit_connections
    UNION ALL SELECT 'raw_connections', 'too_long', 'location_id', count(*) FILTER (WHERE length(location) > 32), 'warn' FROM lit_connections
    UNION ALL SELECT 'raw_connections', 'too_long', 'equipment_id', count(*) FILTER (WHERE length(equipment) > 32), 'warn' FROM lit_connections
    UNION ALL SELECT 'raw_connections', 'too_long', 'connection_status', count(*) FILTER (WHERE length(connection_status) > 32), 'warn' FROM lit_connections
    UNION ALL SELECT 'raw_equipment', 'not_null', 'equipment_id', count(*) FILTER (WHERE equipment IS NULL), 'error' FROM lit_equipment
    UNION ALL SELECT 'raw_equipment', 'unique', 'equipment_id',
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM lit_equipment WHERE equipment IS NOT NULL
                                             GROUP BY lower(rtrim(equipment)) HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'raw_equipment', 'too_long', 'equipment_id', count(*) FILTER (WHERE length(equipment) > 32), 'warn' FROM lit_equipment
    UNION ALL SELECT 'raw_equipment', 'too_long', 'equip_class', count(*) FILTER (WHERE length(equipment_class) > 64), 'warn' FROM lit_equipment
    UNION ALL SELECT 'raw_rate_history', 'not_null', 'location_id', count(*) FILTER (WHERE um_location_id IS NULL), 'error' FROM lit_history
    UNION ALL SELECT 'raw_rate_history', 'not_null', 'equipment_id', count(*) FILTER (WHERE um_equipment_id IS NULL), 'error' FROM lit_history
    UNION ALL SELECT 'raw_rate_history', 'not_null', 'connect_seq', count(*) FILTER (WHERE um_connect_seq IS NULL), 'error' FROM lit_history
    UNION ALL SELECT 'raw_rate_history', 'too_long', 'location_id', count(*) FILTER (WHERE length(um_location_id) > 32), 'warn' FROM lit_history
    UNION ALL SELECT 'raw_rate_history', 'too_long', 'equipment_id', count(*) FILTER (WHERE length(um_equipment_id) > 32), 'warn' FROM lit_history
    UNION ALL SELECT 'raw_rate_history', 'too_long', 'rate1', count(*) FILTER (WHERE length(umtar1) > 16), 'warn' FROM lit_history
) t

SELECT location_id, equipment_id, connection_status, connection_date, disconnection_date, anomaly
FROM (
    SELECT *, 'ends_before_start' AS anomaly FROM raw_connections
    WHERE connection_date IS NOT NULL AND disconnection_date IS NOT NULL
      AND disconnection_date <> DATE '1900-01-01' AND disconnection_date < connection_date
    UNION ALL
    SELECT *, 'active_with_end' FROM raw_connections
    WHERE lower(rtrim(connection_status)) = 'active' AND disconnection_date IS NOT NULL
      AND disconnection_date <> DATE '1900-01-01'
    UNION ALL
    SELECT *, 'closed_without_end' FROM raw_connections
    WHERE connection_status IS NOT NULL AND lower(rtrim(connection_status)) <> 'active'
      AND (disconnection_date IS NULL OR disconnection_date = DATE '1900-01-01')
    UNION ALL
    SELECT *, 'missing_start' FROM raw_connections WHERE connection_date IS NULL
) t

SELECT check_id, check_name, table_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM (
    SELECT 1 AS check_id, 'not_null location_id' AS check_name, 'raw_connections' AS table_name, 'error' AS severity,
           (SELECT count(*) FROM raw_connections WHERE location_id IS NULL) AS failures
    UNION ALL SELECT 2, 'not_null equipment_id', 'raw_connections', 'error',
           (SELECT count(*) FROM raw_connections WHERE equipment_id IS NULL)
    UNION ALL SELECT 3, 'unique equipment_id', 'raw_equipment', 'error',
           (SELECT count(*) FROM (SELECT lower(rtrim(equipment_id)) FROM raw_equipment WHERE equipment_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 4, 'not_null equipment_id', 'raw_equipment', 'error',
           (SELECT count(*) FROM raw_equipment WHERE equipment_id IS NULL)
    UNION ALL SELECT 5, 'not_null equipment_id', 'raw_rate_history', 'error',
           (SELECT count(*) FROM raw_rate_history WHERE equipment_id IS NULL)
    UNION ALL SELECT 6, 'unique_combination location_id, equipment_id, month_num', 'rental_monthly_kwh', 'error',
           (SELECT count(*) FROM (SELECT 1 FROM rental_tall GROUP BY lower(rtrim(location_id)), lower(rtrim(equipment_id)), month_num
                                  HAVING count(*) > 1))
    UNION ALL SELECT 7, 'unique_combination object_id_1, month_num', 'street_monthly_kwh', 'error',
           (SELECT count(*) FROM (SELECT 1 FROM street_tall GROUP BY object_id_1, month_num HAVING count(*) > 1))
    UNION ALL SELECT 8, 'not_null KWH', 'rental_mart', 'warn', (SELECT count(*) FROM rental_mart WHERE "KWH" IS NULL)
    UNION ALL SELECT 9, 'not_null kWh', 'street_mart', 'warn', (SELECT count(*) FROM street_mart WHERE "kWh" IS NULL)
) t

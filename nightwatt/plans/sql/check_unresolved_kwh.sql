SELECT population, CAST({month} AS TINYINT) AS month_num, mart_rows, null_kwh,
       CASE WHEN null_kwh = 0 THEN 'pass' ELSE 'warn' END AS status
FROM (
    SELECT 'rental' AS population, count(*) AS mart_rows, count(*) FILTER (WHERE "KWH" IS NULL) AS null_kwh FROM rental_mart
    UNION ALL
    SELECT 'street', count(*), count(*) FILTER (WHERE "kWh" IS NULL) FROM street_mart
) t

SELECT 'rental' AS population, month_num, count(*) AS assets, count(est_kwh) AS resolved,
       CAST(coalesce(sum(est_kwh), 0) AS BIGINT) AS total_kwh FROM rental_tall GROUP BY month_num
UNION ALL
SELECT 'street', month_num, count(*), count(est_kwh), CAST(coalesce(sum(est_kwh), 0) AS BIGINT)
FROM street_tall GROUP BY month_num

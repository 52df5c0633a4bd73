SELECT 'rental' AS population, month_num, count(*) AS rows, count(*) FILTER (WHERE est_kwh IS NULL) AS null_kwh
FROM rental_tall GROUP BY month_num
UNION ALL
SELECT 'street', month_num, count(*), count(*) FILTER (WHERE est_kwh IS NULL) FROM street_tall GROUP BY month_num

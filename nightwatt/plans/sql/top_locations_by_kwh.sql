SELECT CAST(row_number() OVER (ORDER BY total_kwh DESC, location_id) AS INTEGER) AS rank,
       location_id, connections, total_kwh
FROM (
    SELECT location_id, count(*) AS connections, CAST(coalesce(sum(est_kwh), 0) AS BIGINT) AS total_kwh
    FROM rental_tall WHERE month_num = {month} GROUP BY location_id
) t
ORDER BY total_kwh DESC, location_id LIMIT 20

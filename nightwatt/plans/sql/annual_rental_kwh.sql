SELECT location_id, equipment_id, count(*) AS tall_rows, CAST(sum(est_kwh) AS BIGINT) AS annual_kwh,
       count(*) FILTER (WHERE est_kwh IS NULL) AS unresolved_rows
FROM rental_tall GROUP BY location_id, equipment_id

SELECT 'rental_mart' AS mart, count(*) AS row_count, count(*) FILTER (WHERE "KWH" IS NULL) AS null_kwh FROM rental_mart
UNION ALL SELECT 'street_mart', count(*), count(*) FILTER (WHERE "kWh" IS NULL) FROM street_mart

SELECT r.bill_rate, t.month_num, count(*) AS connections,
       CAST(coalesce(sum(t.fixed_mult), 0) AS BIGINT) AS lights,
       CAST(coalesce(sum(t.est_kwh), 0) AS BIGINT) AS total_kwh
FROM rental_tall t LEFT JOIN rate_lookup r ON r.rate_key = lower(rtrim(t.rate1))
GROUP BY r.bill_rate, t.month_num

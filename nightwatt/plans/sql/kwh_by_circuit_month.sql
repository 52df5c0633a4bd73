SELECT substation, feeder, month_num, count(*) AS lights, count(est_kwh) AS resolved,
       CAST(coalesce(sum(est_kwh), 0) AS BIGINT) AS total_kwh
FROM street_tall GROUP BY substation, feeder, month_num

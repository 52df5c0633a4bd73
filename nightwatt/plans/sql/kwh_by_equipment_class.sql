SELECT left(equip_class, 50) AS equip_class_50, month_num, count(*) AS connections,
       CAST(coalesce(sum(est_kwh), 0) AS BIGINT) AS total_kwh
FROM rental_tall GROUP BY 1, 2

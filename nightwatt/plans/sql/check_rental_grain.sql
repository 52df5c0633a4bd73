SELECT lower(rtrim(location_id)) AS location_key, lower(rtrim(equipment_id)) AS equipment_key,
       month_num, count(*) AS occurrences
FROM rental_tall GROUP BY 1, 2, 3 HAVING count(*) > 1

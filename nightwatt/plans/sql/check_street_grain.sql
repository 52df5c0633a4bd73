SELECT object_id_1, month_num, count(*) AS occurrences
FROM street_tall GROUP BY 1, 2 HAVING count(*) > 1

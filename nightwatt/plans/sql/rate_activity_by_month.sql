SELECT CAST(date_trunc('month', h.modified_at) AS TIMESTAMP) AS month_start, r.bill_rate, count(*) AS rows
FROM rate_history h LEFT JOIN rate_lookup r ON r.rate_key = lower(rtrim(h.umtar1))
WHERE lower(left(h.um_equipment_id, 2)) = 'zz'
GROUP BY 1, 2

SELECT c.equipment_key, c.connect_seq,
       count(DISTINCT s.rate1) + max(CASE WHEN s.rate1 IS NULL THEN 1 ELSE 0 END) AS distinct_codes,
       c.rate1 AS chosen_rate
FROM current_rate c
JOIN scoped s ON lower(rtrim(s.equipment_id)) = c.equipment_key AND s.connect_seq = c.connect_seq
GROUP BY c.equipment_key, c.connect_seq, c.rate1
HAVING count(DISTINCT s.rate1) + max(CASE WHEN s.rate1 IS NULL THEN 1 ELSE 0 END) >= 2

SELECT coalesce(b.equipment_key, a.equipment_key) AS equipment_key, b.rate1 AS rate_before, a.rate1 AS rate_after
FROM (SELECT * FROM as_of_states WHERE cutoff = 1) b
FULL OUTER JOIN (SELECT * FROM as_of_states WHERE cutoff = 2) a USING (equipment_key)
WHERE b.rate1 IS DISTINCT FROM a.rate1

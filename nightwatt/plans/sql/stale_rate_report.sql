SELECT t.equipment_key, t.connect_seq AS top_seq_all, t.rate1 AS top_rate_all,
       c.connect_seq AS top_seq_scoped, c.rate1 AS current_rate
FROM (SELECT equipment_key, connect_seq, rate1 FROM (
          SELECT lower(rtrim(equipment_id)) AS equipment_key, connect_seq, rate1,
                 row_number() OVER (PARTITION BY lower(rtrim(equipment_id)) ORDER BY connect_seq DESC, rate1 DESC NULLS LAST) AS rn
          FROM raw_rate_history) x WHERE rn = 1) t
LEFT JOIN current_rate c USING (equipment_key)
WHERE t.equipment_key IN (SELECT lower(rtrim(equipment_id)) FROM active)
  AND (c.connect_seq IS NULL OR c.connect_seq < t.connect_seq)

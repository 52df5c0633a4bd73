, connected AS (
    SELECT * FROM raw_connections
    WHERE connection_date <= DATE '2024-03-31'
      AND (disconnection_date IS NULL OR disconnection_date = DATE '1900-01-01'
           OR disconnection_date >= DATE '2024-03-01')
),
known_rates AS (
    SELECT lower(rtrim(h.equipment_id)) AS equipment_key, h.rate1,
           row_number() OVER (PARTITION BY lower(rtrim(h.equipment_id))
                              ORDER BY h.connect_seq DESC, h.rate1 DESC NULLS LAST) AS place
    FROM timed_history h
    WHERE h.modified_at < TIMESTAMP '2024-04-01'
      AND EXISTS (SELECT 1 FROM connected c
                  WHERE lower(rtrim(c.location_id)) = lower(rtrim(h.location_id))
                    AND lower(rtrim(c.equipment_id)) = lower(rtrim(h.equipment_id)))
)
SELECT c.location_id, c.equipment_id, c.connection_date, c.disconnection_date, c.fixed_mult,
       k.rate1, e.equip_class, r.wattage, m.month_num,
       CAST(round(r.wattage * m.monthly_darkness_hours * c.fixed_mult * 0.001) AS INTEGER) AS est_kwh
FROM connected c
LEFT JOIN known_rates k ON k.equipment_key = lower(rtrim(c.equipment_id)) AND k.place = 1
LEFT JOIN equipment_by_key e ON e.equipment_key = lower(rtrim(c.equipment_id))
LEFT JOIN rate_lookup r ON r.rate_key = lower(rtrim(k.rate1))
JOIN monthly_darkness m ON m.month_num = 3

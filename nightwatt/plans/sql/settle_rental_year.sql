, nights AS (
    SELECT CAST(t.d AS DATE) AS day, n.month_num, n.darkness_hours
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
    JOIN darkness_daily n ON n.month_num = month(t.d) AND n.day_num = day(t.d)
),
connection_days AS (
    SELECT lower(rtrim(c.location_id)) AS location_key, lower(rtrim(c.equipment_id)) AS equipment_key, c.fixed_mult, n.*
    FROM raw_connections c JOIN nights n
      ON c.connection_date <= n.day
     AND (c.disconnection_date IS NULL OR c.disconnection_date = DATE '1900-01-01' OR c.disconnection_date >= n.day)
),
in_force AS (
    SELECT d.equipment_key, d.day, h.rate1,
           row_number() OVER (PARTITION BY d.equipment_key, d.day ORDER BY h.connect_seq DESC, h.rate1 DESC NULLS LAST) AS place
    FROM (SELECT DISTINCT location_key, equipment_key, day FROM connection_days) d
    JOIN timed_history h ON lower(rtrim(h.location_id)) = d.location_key AND lower(rtrim(h.equipment_id)) = d.equipment_key
     AND CAST(h.modified_at AS DATE) <= d.day
),
priced AS (
    SELECT d.location_key, d.month_num, r.wattage * d.darkness_hours * d.fixed_mult AS watt_hours
    FROM connection_days d
    LEFT JOIN in_force f ON f.equipment_key = d.equipment_key AND f.day = d.day AND f.place = 1
    LEFT JOIN rate_lookup r ON r.rate_key = lower(rtrim(f.rate1))
)
SELECT location_key, month_num, count(*) AS connection_days, count(*) - count(watt_hours) AS unresolved_days,
       CAST(round(sum(watt_hours) * 0.001) AS BIGINT) AS kwh
FROM priced GROUP BY location_key, month_num

SELECT CAST(c.m AS TINYINT) AS month_num, c.expected_days,
       coalesce(d.days, 0) AS days, d.min_hours, d.max_hours,
       coalesce(d.days = c.expected_days AND d.distinct_days = c.expected_days AND d.min_day = 1
                AND d.max_day = c.expected_days AND d.bad = 0 AND d.null_days = 0, false) AS ok
FROM (SELECT m, [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m] AS expected_days FROM range(1, 13) r(m)) c
LEFT JOIN (
    SELECT month_num, count(*) AS days, min(darkness_hours) AS min_hours, max(darkness_hours) AS max_hours,
           count(DISTINCT day_num) AS distinct_days, min(day_num) AS min_day, max(day_num) AS max_day,
           count(*) FILTER (WHERE darkness_hours IS NULL OR darkness_hours < 0 OR darkness_hours > 24) AS bad,
           count(*) FILTER (WHERE day_num IS NULL) AS null_days
    FROM darkness_daily GROUP BY month_num
) d ON d.month_num = c.m

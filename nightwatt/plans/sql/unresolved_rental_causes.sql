SELECT a.location_id, a.equipment_id, c.rate1, a.fixed_mult,
       CASE WHEN c.equipment_key IS NULL THEN 'no_history'
            WHEN c.rate1 IS NULL THEN 'null_rate'
            WHEN r.rate_key IS NULL THEN 'unknown_rate'
            WHEN a.fixed_mult IS NULL THEN 'null_lights' END AS cause
FROM active a
LEFT JOIN current_rate c ON c.equipment_key = lower(rtrim(a.equipment_id))
LEFT JOIN rate_lookup r ON r.rate_key = lower(rtrim(c.rate1))
WHERE c.equipment_key IS NULL OR c.rate1 IS NULL OR r.rate_key IS NULL OR a.fixed_mult IS NULL

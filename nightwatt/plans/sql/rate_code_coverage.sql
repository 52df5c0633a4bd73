SELECT g.code_key, g.history_rows, g.spellings, r.rate_key IS NOT NULL AS known, r.wattage
FROM (SELECT upper(rtrim(rate1)) AS code_key, count(*) AS history_rows, count(DISTINCT rate1) AS spellings
      FROM raw_rate_history GROUP BY 1) g
LEFT JOIN rate_lookup r ON r.rate_key = lower(g.code_key)

SELECT object_id_1, kwh_hr, wattage,
       CASE WHEN kwh_hr IS NULL THEN 'null' WHEN kwh_hr <= 0 THEN 'not_positive' WHEN kwh_hr > 1 THEN 'above_one' END AS kwh_hr_issue,
       CASE WHEN wattage IS NULL THEN 'null' WHEN wattage <= 0 THEN 'not_positive' END AS wattage_issue
FROM in_scope
WHERE NOT coalesce(kwh_hr > 0 AND kwh_hr <= 1, false) AND NOT coalesce(wattage > 0, false)

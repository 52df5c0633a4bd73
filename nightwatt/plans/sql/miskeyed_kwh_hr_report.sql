SELECT object_id_1, kwh_hr, wattage, coalesce(kwh_hr = wattage, false) AS equals_wattage,
       CASE WHEN kwh_hr <= 1000 THEN kwh_hr / 1000.0 END AS suggested_kwh_hr
FROM in_scope WHERE kwh_hr > 1

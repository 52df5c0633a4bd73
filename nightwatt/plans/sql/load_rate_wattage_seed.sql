SELECT left(bill_rate, 16) AS bill_rate, left(es_rate, 16) AS es_rate,
       left(light_type, 64) AS light_type, wattage, nominal_wattage
FROM rate_wattage

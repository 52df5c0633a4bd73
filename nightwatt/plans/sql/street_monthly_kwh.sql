SELECT object_id_1, light_number, subtype_cd, light_type, date_installed, substation, feeder,
       wattage, month_num, est_kwh
FROM street_tall

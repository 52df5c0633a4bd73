SELECT location_id, equipment_id, connection_date, disconnection_date, fixed_mult, rate1,
       equip_class, wattage, month_num, est_kwh
FROM rental_tall

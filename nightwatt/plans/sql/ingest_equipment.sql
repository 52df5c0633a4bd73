SELECT * FROM raw_equipment

-- Reference definitions of the monthly model in DuckDB SQL, over the six input tables
-- registered under their own names. Text keys compare in lower case without trailing
-- blanks; outputs keep the original text. Each query file appends its SELECT.
WITH
raw_connections AS (
    SELECT left(location, 32) AS location_id,
           left(equipment, 32) AS equipment_id,
           connection_date,
           disconnection_date,
           left(connection_status, 32) AS connection_status,
           CAST(trunc(consumption) AS INTEGER) AS fixed_mult
    FROM connection_master
    WHERE lower(left(equipment, 2)) = 'zz'
),
raw_equipment AS (
    SELECT left(equipment, 32) AS equipment_id, left(equipment_class, 64) AS equip_class
    FROM equipment_master
    WHERE lower(left(equipment, 2)) = 'zz'
),
raw_rate_history AS (
    SELECT left(um_location_id, 32) AS location_id,
           left(um_equipment_id, 32) AS equipment_id,
           um_connect_seq AS connect_seq,
           left(umtar1, 16) AS rate1
    FROM rate_history
    WHERE lower(left(um_equipment_id, 2)) = 'zz'
),
active AS (
    SELECT * FROM raw_connections
    WHERE lower(rtrim(connection_status)) = 'active'
),
scoped AS (
    SELECT h.* FROM raw_rate_history h
    WHERE EXISTS (SELECT 1 FROM active a
                  WHERE lower(rtrim(a.location_id)) = lower(rtrim(h.location_id))
                    AND lower(rtrim(a.equipment_id)) = lower(rtrim(h.equipment_id)))
),
ranked AS (
    SELECT lower(rtrim(equipment_id)) AS equipment_key, connect_seq, rate1,
           row_number() OVER (PARTITION BY lower(rtrim(equipment_id))
                              ORDER BY connect_seq DESC, rate1 DESC NULLS LAST) AS rn
    FROM scoped
),
current_rate AS (
    SELECT equipment_key, connect_seq, rate1 FROM ranked WHERE rn = 1
),
equipment_by_key AS (
    SELECT lower(rtrim(equipment_id)) AS equipment_key, max(equip_class) AS equip_class
    FROM raw_equipment GROUP BY 1
),
connection_info AS (
    SELECT a.location_id, a.equipment_id, a.connection_date, a.disconnection_date,
           a.fixed_mult, c.rate1, e.equip_class
    FROM active a
    LEFT JOIN current_rate c ON c.equipment_key = lower(rtrim(a.equipment_id))
    LEFT JOIN equipment_by_key e ON e.equipment_key = lower(rtrim(a.equipment_id))
),
rate_lookup AS (
    SELECT lower(rtrim(bill_rate)) AS rate_key, arg_max(bill_rate, bill_rate) AS bill_rate,
           arg_max(wattage, bill_rate) AS wattage
    FROM rate_wattage GROUP BY 1
),
monthly_darkness AS (
    SELECT month_num, CAST(sum(darkness_hours) AS DECIMAL(8, 4)) AS monthly_darkness_hours
    FROM darkness_daily GROUP BY month_num
),
rental_tall AS (
    SELECT i.*, r.wattage, m.month_num,
           CAST(round(r.wattage * m.monthly_darkness_hours * i.fixed_mult * 0.001) AS INTEGER) AS est_kwh
    FROM connection_info i
    LEFT JOIN rate_lookup r ON r.rate_key = lower(rtrim(i.rate1))
    CROSS JOIN monthly_darkness m
),
staged_lights AS (
    SELECT object_id_1, object_id, left(street, 64) AS street, kwh_hr,
           left(subtype_cd, 32) AS subtype_cd, left(manufacturer, 64) AS manufacturer,
           left(model, 64) AS model, left(light_type, 16) AS light_type,
           left(image_path, 256) AS image_path, date_installed,
           left(light_number, 16) AS light_number, latitude, longitude,
           left(pole, 32) AS pole, lumens, wattage, left(comments, 128) AS comments,
           left(bracket_type, 16) AS bracket_type, left(banners, 32) AS banners,
           left(circuit, 16) AS circuit
    FROM street_lights
),
split_lights AS (
    SELECT *,
           CASE WHEN length(rtrim(circuit)) >= 2 THEN left(circuit, 2) END AS substation,
           CASE WHEN length(rtrim(circuit)) > 2 THEN substring(rtrim(circuit), 3) END AS feeder
    FROM staged_lights
),
in_scope AS (
    SELECT object_id_1, light_number, subtype_cd, light_type, date_installed,
           substation, feeder, kwh_hr, wattage
    FROM split_lights
    WHERE lower(rtrim(subtype_cd)) IN ('streetlight', 'decorative streetlight')
),
street_tall AS (
    SELECT s.object_id_1, s.light_number, s.subtype_cd, s.light_type, s.date_installed,
           s.substation, s.feeder, s.wattage, m.month_num,
           CASE WHEN s.kwh_hr > 0 AND s.kwh_hr <= 1
                     THEN CAST(round(s.kwh_hr * CAST(m.monthly_darkness_hours AS DOUBLE)) AS INTEGER)
                WHEN s.wattage > 0
                     THEN CAST(round(s.wattage * m.monthly_darkness_hours * 0.001) AS INTEGER)
           END AS est_kwh,
           s.kwh_hr
    FROM in_scope s CROSS JOIN monthly_darkness m
),
rental_mart AS (
    SELECT left(location_id, 50) AS "LocationID",
           strftime(connection_date, '%Y-%m-%d') AS "ConnectionDate",
           strftime(disconnection_date, '%Y-%m-%d') AS "DisConnectionDate",
           left(equipment_id, 50) AS "EquipmentID",
           left(rate1, 50) AS "Rate1",
           left(equip_class, 50) AS "EquipClass",
           CAST(wattage AS VARCHAR) AS "Wattage",
           CAST(est_kwh AS VARCHAR) AS "KWH"
    FROM rental_tall WHERE month_num = {month}
),
street_mart AS (
    SELECT left(coalesce(light_number, '') || '-' || CAST(object_id_1 AS VARCHAR), 50) AS "Account Number",
           CAST(NULL AS VARCHAR) AS "Account Sub",
           CAST(NULL AS VARCHAR) AS "Sequence",
           strftime(date_installed, '%Y-%m-%d') AS "Connect Date",
           CAST(NULL AS VARCHAR) AS "Disconnect Date",
           substation AS "Substation",
           feeder AS "Feeder",
           CAST(NULL AS VARCHAR) AS "Rate Type",
           CAST(est_kwh AS VARCHAR) AS "kWh",
           CAST(wattage AS VARCHAR) AS "Wattage"
    FROM street_tall WHERE month_num = {month}
),
lit_connections AS (
    SELECT * FROM connection_master WHERE lower(left(equipment, 2)) = 'zz'
),
lit_equipment AS (
    SELECT * FROM equipment_master WHERE lower(left(equipment, 2)) = 'zz'
),
lit_history AS (
    SELECT * FROM rate_history WHERE lower(left(um_equipment_id, 2)) = 'zz'
),
timed_history AS (
    SELECT left(um_location_id, 32) AS location_id, left(um_equipment_id, 32) AS equipment_id,
           um_connect_seq AS connect_seq, left(umtar1, 16) AS rate1, modified_at
    FROM lit_history
),
as_of_states AS (
    SELECT cutoff, equipment_key, rate1 FROM (
        SELECT c.cutoff, lower(rtrim(h.equipment_id)) AS equipment_key, h.rate1,
               row_number() OVER (PARTITION BY c.cutoff, lower(rtrim(h.equipment_id))
                                  ORDER BY h.connect_seq DESC, h.rate1 DESC NULLS LAST) AS rn
        FROM timed_history h
        JOIN (SELECT 1 AS cutoff, TIMESTAMP '{as_of}' AS t UNION ALL SELECT 2, TIMESTAMP '{as_of_later}') c
          ON h.modified_at <= c.t
        WHERE EXISTS (SELECT 1 FROM active a WHERE lower(rtrim(a.location_id)) = lower(rtrim(h.location_id))
                                              AND lower(rtrim(a.equipment_id)) = lower(rtrim(h.equipment_id)))
    ) x WHERE rn = 1
)

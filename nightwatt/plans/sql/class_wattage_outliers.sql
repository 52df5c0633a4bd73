, classed AS (
    SELECT i.*, r.wattage, lower(rtrim(i.equip_class)) AS class_key
    FROM connection_info i JOIN rate_lookup r ON r.rate_key = lower(rtrim(i.rate1))
    WHERE i.equip_class IS NOT NULL AND r.wattage IS NOT NULL
),
usual AS (
    SELECT class_key, wattage AS usual_wattage,
           row_number() OVER (PARTITION BY class_key ORDER BY count(*) DESC, wattage) AS place
    FROM classed GROUP BY class_key, wattage
)
SELECT location_id, equipment_id, equip_class, rate1, wattage, usual_wattage
FROM classed JOIN usual USING (class_key)
WHERE place = 1 AND (wattage > 2 * usual_wattage OR wattage * 2 < usual_wattage)

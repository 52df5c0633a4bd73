, placed AS (
    SELECT object_id_1, substation, feeder, upper(rtrim(substation)) AS label, radians(latitude) AS lat, radians(longitude) AS lon
    FROM split_lights
    WHERE lower(rtrim(subtype_cd)) IN ('streetlight', 'decorative streetlight') AND substation IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
neighbours AS (
    SELECT a.object_id_1, b.label,
           row_number() OVER (PARTITION BY a.object_id_1 ORDER BY
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2), b.object_id_1) AS place
    FROM placed a JOIN placed b ON a.object_id_1 <> b.object_id_1
),
shared AS (
    SELECT object_id_1, label, count(*) AS agreeing, sum(count(*)) OVER (PARTITION BY object_id_1) AS neighbours
    FROM neighbours WHERE place <= 8 GROUP BY object_id_1, label
)
SELECT p.object_id_1, p.substation, p.feeder, s.label AS neighbour_substation, CAST(s.agreeing AS INTEGER) AS agreeing
FROM placed p JOIN shared s USING (object_id_1)
WHERE 2 * s.agreeing > s.neighbours AND s.label <> p.label

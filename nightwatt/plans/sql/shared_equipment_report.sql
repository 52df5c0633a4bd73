SELECT s.equipment_key, s.active_locations, c.rate1 AS current_rate, c.connect_seq AS rate_seq
FROM (SELECT lower(rtrim(equipment_id)) AS equipment_key, count(DISTINCT lower(rtrim(location_id))) AS active_locations
      FROM active GROUP BY 1 HAVING count(DISTINCT lower(rtrim(location_id))) >= 2) s
LEFT JOIN current_rate c USING (equipment_key)

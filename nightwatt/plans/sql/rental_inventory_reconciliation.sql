SELECT g.n AS gis_rental_lights, a.n AS active_connections, a.lights AS billed_lights, a.lights - g.n AS difference
FROM (SELECT count(*) AS n FROM split_lights WHERE lower(rtrim(subtype_cd)) = 'rental') g,
     (SELECT count(*) AS n, CAST(coalesce(sum(fixed_mult), 0) AS BIGINT) AS lights FROM active) a

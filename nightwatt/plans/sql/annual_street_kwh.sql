SELECT object_id_1, coalesce(light_number, '') || '-' || CAST(object_id_1 AS VARCHAR) AS account_number,
       CAST(sum(est_kwh) AS BIGINT) AS annual_kwh
FROM street_tall GROUP BY object_id_1, light_number

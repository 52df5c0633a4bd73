SELECT connection_status, count(*) AS rows, count(DISTINCT lower(rtrim(equipment_id))) AS equipment,
       coalesce(lower(rtrim(connection_status)) = 'active', false) AS treated_active,
       coalesce(connection_status = 'Active', false) AS exact_active
FROM raw_connections GROUP BY connection_status

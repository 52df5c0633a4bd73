SELECT location_key, group_id, group_locations, group_equipment FROM (
    WITH RECURSIVE links AS (
        SELECT DISTINCT lower(rtrim(location_id)) AS loc, lower(rtrim(equipment_id)) AS eq
        FROM raw_connections WHERE location_id IS NOT NULL AND equipment_id IS NOT NULL
    ),
    reach(loc, label) AS (
        SELECT loc, loc FROM links
        UNION
        SELECT l2.loc, r.label FROM reach r
        JOIN links l1 ON l1.loc = r.loc
        JOIN links l2 ON l2.eq = l1.eq
    ),
    labels AS (SELECT loc, min(label) AS group_id FROM reach GROUP BY loc),
    loc_counts AS (SELECT group_id, count(*) AS group_locations FROM labels GROUP BY group_id),
    eq_counts AS (
        SELECT l.group_id, count(DISTINCT k.eq) AS group_equipment
        FROM links k JOIN labels l USING (loc) GROUP BY l.group_id
    )
    SELECT labels.loc AS location_key, labels.group_id, loc_counts.group_locations, eq_counts.group_equipment
    FROM labels JOIN loc_counts USING (group_id) JOIN eq_counts USING (group_id)
) t

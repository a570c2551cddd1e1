WITH stored AS (SELECT * FROM ${all_members} WHERE dimension != 'cities'), unseen AS (
    SELECT dimension, name, min([file_id, line_no]) AS first_seen
    FROM ${flat_sightings} ANTI JOIN stored USING (dimension, name)
    GROUP BY dimension, name
)
SELECT dimension, name, false AS is_new, member_id FROM stored
UNION ALL
SELECT dimension, name, true,
       (SELECT coalesce(max(member_id), 0) FROM stored WHERE stored.dimension = unseen.dimension)
       + row_number() OVER (PARTITION BY dimension ORDER BY first_seen)
FROM unseen

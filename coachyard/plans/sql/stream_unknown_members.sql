SELECT dimension, name, count(*) AS row_count, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM ${flat_sightings} ANTI JOIN ${all_members} USING (dimension, name)
GROUP BY dimension, name

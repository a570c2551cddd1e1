WITH pointers AS (
    SELECT batch_id, unnest(['terminal_id', 'company_id', 'origin_city_id', 'vehicle_class_id']) AS column_name,
           unnest(['terminals', 'companies', 'cities', 'vehicle_classes']) AS dimension,
           unnest([terminal_id, company_id, origin_city_id, vehicle_class_id]) AS member_id
    FROM staged_trips
)
SELECT column_name, member_id AS orphan_id, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count
FROM pointers ANTI JOIN ${all_members} USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY column_name, member_id

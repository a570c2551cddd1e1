WITH files AS (
    SELECT file_id, min(received_at) AS received_at, count(*) AS record_count,
           list_sort(list([terminal_name, company_name, subregion, origin_city, vehicle_class,
                           departed_at, arrived_at, passengers])) AS records
    FROM ${present_values}
    GROUP BY file_id
)
SELECT file_id, first(file_id) OVER (PARTITION BY records ORDER BY received_at, file_id) AS original_file_id,
       record_count
FROM files
QUALIFY file_id != original_file_id

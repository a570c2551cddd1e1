SELECT file_id, CASE WHEN in_sound_file THEN 'loaded' ELSE 'refused' END AS status, count(*) AS rows_read,
       count(*) FILTER (in_sound_file AND NOT incomplete) AS trips_loaded,
       coalesce(sum(passengers) FILTER (in_sound_file AND NOT incomplete), 0)::BIGINT AS passengers_loaded
FROM ${typed_arrivals}
GROUP BY file_id, in_sound_file

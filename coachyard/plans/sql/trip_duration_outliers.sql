WITH quartiles AS (
    SELECT origin_city_id, terminal_id,
           list(duration_minutes ORDER BY duration_minutes)[(count(*) + 3) // 4] AS q1_minutes,
           list(duration_minutes ORDER BY duration_minutes)[(3 * count(*) + 3) // 4] AS q3_minutes
    FROM ${timed_trips}
    GROUP BY origin_city_id, terminal_id
)
SELECT trip_id, origin_city_id, terminal_id, duration_minutes, q1_minutes, q3_minutes,
       CASE WHEN duration_minutes > q3_minutes THEN 'slow' ELSE 'fast' END AS direction
FROM ${timed_trips} JOIN quartiles USING (origin_city_id, terminal_id)
WHERE duration_minutes NOT BETWEEN 4 * q1_minutes - 3 * q3_minutes AND 4 * q3_minutes - 3 * q1_minutes

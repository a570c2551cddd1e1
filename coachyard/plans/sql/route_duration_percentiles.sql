WITH routes AS (
    SELECT origin_city_id, terminal_id, count(*) AS trip_count,
           list(duration_minutes ORDER BY duration_minutes) AS sorted
    FROM ${timed_trips}
    WHERE duration_minutes > 0
    GROUP BY origin_city_id, terminal_id
)
SELECT * EXCLUDE (sorted), sorted[(50 * trip_count + 99) // 100] AS p50_minutes,
       sorted[(90 * trip_count + 99) // 100] AS p90_minutes, sorted[(95 * trip_count + 99) // 100] AS p95_minutes,
       p95_minutes / p50_minutes AS buffer_ratio
FROM routes

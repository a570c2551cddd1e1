WITH RECURSIVE flows AS (
    SELECT 0 AS iteration, origin_city_id, terminal_id, sum(trips_before)::BIGINT AS november_trips,
           sum(trips_after)::BIGINT AS december_trips, november_trips::DOUBLE AS expected_trips
    FROM ${route_entry_exit}
    GROUP BY origin_city_id, terminal_id
    HAVING november_trips > 0 AND december_trips > 0
    UNION ALL
    SELECT iteration + 1, origin_city_id, terminal_id, november_trips, december_trips,
           scaled * sum(december_trips) OVER terminal / sum(scaled) OVER terminal
    FROM (
        SELECT *, expected_trips * sum(december_trips) OVER city / sum(expected_trips) OVER city AS scaled
        FROM flows
        WINDOW city AS (PARTITION BY origin_city_id)
    )
    WHERE iteration < 10
    WINDOW terminal AS (PARTITION BY terminal_id)
)
SELECT * EXCLUDE (iteration) FROM flows WHERE iteration = 10

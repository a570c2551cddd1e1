WITH changes AS (
    SELECT company_id, vehicle_class_id, unnest([departed_at, arrived_at]) AS moment, unnest([1, -1]) AS step,
           duration_minutes
    FROM ${timed_trips}
    WHERE duration_minutes BETWEEN 1 AND 1440
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY company_id, vehicle_class_id ORDER BY moment) AS on_road FROM changes
)
SELECT company_id, vehicle_class_id, max(on_road)::BIGINT AS max_on_road,
       first(moment ORDER BY on_road DESC, moment) AS first_reached_at,
       (sum(duration_minutes) FILTER (step = 1))::BIGINT AS road_minutes
FROM levels
GROUP BY company_id, vehicle_class_id

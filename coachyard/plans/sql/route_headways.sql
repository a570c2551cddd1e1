WITH gaps AS (
    SELECT origin_city_id, terminal_id, date_diff('minute', lag(arrived_at) OVER route_day, arrived_at) AS gap
    FROM trips
    WINDOW route_day AS (PARTITION BY origin_city_id, terminal_id, arrived_at::DATE ORDER BY arrived_at)
)
SELECT origin_city_id, terminal_id, count(*) AS gap_count, avg(gap) AS mean_gap_minutes,
       max(gap)::INT AS max_gap_minutes, sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_minutes
FROM gaps
WHERE gap IS NOT NULL
GROUP BY origin_city_id, terminal_id

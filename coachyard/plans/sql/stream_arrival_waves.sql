WITH marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY origin_city_id, terminal_id ORDER BY arrived_at)
                           + INTERVAL 30 MINUTES AS is_break
    FROM trips
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY origin_city_id, terminal_id ORDER BY arrived_at) AS wave
    FROM marked
)
SELECT origin_city_id, terminal_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers
FROM numbered
GROUP BY origin_city_id, terminal_id, wave

WITH placed AS (
    SELECT terminal_id, passengers,
           time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trips
)
SELECT name AS terminal_name, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
       count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers
FROM placed JOIN terminals USING (terminal_id)
GROUP BY name, window_start

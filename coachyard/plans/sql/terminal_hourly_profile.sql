WITH grid AS (
    SELECT terminal_id, (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS arrival_hour
    FROM (SELECT terminal_id, unnest(range(168)) AS cell FROM terminals)
), seen AS (SELECT *, isodow(arrived_at) AS weekday FROM ${timed_trips})
SELECT terminal_id, weekday, arrival_hour,
       CASE WHEN arrival_hour IN (6, 7, 8, 9, 16, 17, 18, 19) THEN 'Pico' ELSE 'Valle' END AS time_band,
       count(trip_id) AS total_trips, coalesce(sum(passengers), 0)::BIGINT AS total_passengers,
       (rank() OVER (PARTITION BY terminal_id, weekday ORDER BY total_passengers DESC))::INT AS hour_rank
FROM grid LEFT JOIN seen USING (terminal_id, weekday, arrival_hour)
GROUP BY terminal_id, weekday, arrival_hour

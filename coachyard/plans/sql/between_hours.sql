SELECT terminal_id, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers
FROM trips
WHERE hour(arrived_at) IN (6, 7, 8, 9)
GROUP BY ALL

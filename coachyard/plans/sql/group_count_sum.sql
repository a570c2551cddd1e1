SELECT terminal_id, company_id, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers
FROM trips
GROUP BY ALL

SELECT arrival_hour, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers
FROM ${timed_trips}
GROUP BY ALL

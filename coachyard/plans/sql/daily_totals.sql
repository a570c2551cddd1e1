SELECT arrival_date, terminal_id, company_id, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers,
       (sign(sum(duration_minutes)) * ((2 * abs(sum(duration_minutes)) + count(*)) // (2 * count(*))))::INT
           AS avg_minutes
FROM ${timed_trips}
GROUP BY arrival_date, terminal_id, company_id

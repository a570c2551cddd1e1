SELECT arrival_date, terminal_id, company_id, sum(duration_minutes)::BIGINT AS total_minutes, count(*) AS total_trips,
       sign(total_minutes) * ((2 * abs(total_minutes) + total_trips) // (2 * total_trips)) AS avg_minutes
FROM ${timed_trips}
GROUP BY arrival_date, terminal_id, company_id

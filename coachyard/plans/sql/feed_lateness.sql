WITH delays AS (SELECT *, received_at::DATE - arrived_at::DATE AS delay FROM ${usable_arrivals})
SELECT terminal_name, arrived_at::DATE AS arrival_date, count(*) FILTER (delay <= 0) AS same_day_rows,
       count(*) FILTER (delay = 1) AS next_day_rows, count(*) FILTER (delay > 1) AS later_rows,
       coalesce(sum(passengers) FILTER (delay > 1), 0)::BIGINT AS later_passengers, max(delay)::INT AS max_delay_days
FROM delays
GROUP BY terminal_name, arrival_date

SELECT origin_city_id, lag(arrival_date) OVER (PARTITION BY origin_city_id ORDER BY arrival_date) + 1 AS gap_start,
       arrival_date - 1 AS gap_end, (arrival_date - gap_start)::INT AS gap_days
FROM ${timed_trips}
QUALIFY gap_days >= 3

SELECT date_trunc('month', arrival_date)::DATE AS month_start, terminal_id, company_id,
       (count(*) FILTER (s.total_trips > 0))::INT AS active_days,
       sum(s.total_trips)::BIGINT AS total_trips, sum(s.total_passengers)::BIGINT AS total_passengers,
       sum(avg_minutes * s.total_trips) FILTER (s.total_trips > 0)
       / sum(s.total_trips) FILTER (s.total_trips > 0 AND avg_minutes IS NOT NULL) AS weighted_minutes,
       first(arrival_date ORDER BY s.total_passengers DESC, arrival_date) AS best_day
FROM daily_stats AS s
GROUP BY month_start, terminal_id, company_id

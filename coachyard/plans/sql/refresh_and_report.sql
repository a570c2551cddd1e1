SELECT terminals.name AS terminal_name, companies.name AS company_name, total_trips, total_passengers, avg_minutes,
       updated_at
FROM ${refresh_daily_stats_without_ids} JOIN terminals USING (terminal_id) JOIN companies USING (company_id)
WHERE arrival_date = DATE '2024-12-25'
ORDER BY terminal_name, total_passengers DESC, company_name

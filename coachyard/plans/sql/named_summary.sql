SELECT arrival_date, terminals.name AS terminal_name, companies.name AS company_name, total_trips, total_passengers,
       avg_minutes, updated_at
FROM daily_stats JOIN terminals USING (terminal_id) JOIN companies USING (company_id)

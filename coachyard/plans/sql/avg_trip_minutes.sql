SELECT terminal_id, company_id, max(avg_minutes) FILTER (arrival_date = DATE '2024-12-25') AS avg_minutes
FROM ${daily_totals}
GROUP BY terminal_id, company_id

SELECT * EXCLUDE (arrival_date) FROM ${named_summary}
WHERE arrival_date = DATE '2024-12-25'
ORDER BY terminal_name, total_passengers DESC, company_name

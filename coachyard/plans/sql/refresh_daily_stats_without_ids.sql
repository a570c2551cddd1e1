WITH fresh AS ${audit_timestamp}
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (stat_id) FROM daily_stats ANTI JOIN fresh USING (arrival_date, terminal_id, company_id)

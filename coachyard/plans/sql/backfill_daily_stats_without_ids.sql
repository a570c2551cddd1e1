WITH fresh AS ${daily_totals}
SELECT *, TIMESTAMP '2025-01-15' AS updated_at FROM fresh
UNION ALL
SELECT * EXCLUDE (stat_id) FROM daily_stats ANTI JOIN fresh USING (arrival_date, terminal_id, company_id)

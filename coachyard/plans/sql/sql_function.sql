SELECT stat_id, daily_stats.avg_minutes AS stored_minutes, fresh.avg_minutes AS current_minutes
FROM daily_stats LEFT JOIN ${daily_totals} AS fresh USING (arrival_date, terminal_id, company_id)

SELECT arrival_date, terminal_id, company_id,
       CASE WHEN stat_id IS NULL THEN 'absent' WHEN fresh.total_trips IS NULL THEN 'orphaned' ELSE 'stale' END
           AS status,
       kept.total_trips AS stored_trips, fresh.total_trips AS actual_trips,
       kept.total_passengers AS stored_passengers, fresh.total_passengers AS actual_passengers,
       kept.avg_minutes AS stored_minutes, fresh.avg_minutes AS actual_minutes
FROM daily_stats AS kept FULL JOIN ${daily_totals} AS fresh USING (arrival_date, terminal_id, company_id)
WHERE [stored_trips, stored_passengers, stored_minutes]
      IS DISTINCT FROM [actual_trips, actual_passengers, actual_minutes]

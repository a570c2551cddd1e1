SELECT * FROM ${backfill_daily_stats_without_ids}

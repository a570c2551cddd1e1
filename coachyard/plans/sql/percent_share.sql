WITH ranked AS (SELECT *, terminal_passengers AS market_passengers FROM ${window_partition_sum})
SELECT terminal_id, company_id, share_pct AS market_share_pct FROM ${shares}

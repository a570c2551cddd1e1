WITH totals AS (
    SELECT date_trunc('week', arrived_at)::DATE AS week_start, terminal_id, company_id,
           sum(passengers)::BIGINT AS total_passengers
    FROM trips
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(total_passengers) OVER market AS market_passengers,
           (row_number() OVER (market ORDER BY total_passengers DESC, company_id))::INT AS company_rank
    FROM totals
    WINDOW market AS (PARTITION BY week_start, terminal_id)
), weeks AS ${shares}, shifted AS (
    SELECT week_start + 7 AS week_start, terminal_id, company_id, share_pct AS previous_share_pct,
           company_rank AS previous_rank
    FROM weeks
)
SELECT week_start, terminal_id, company_id, total_passengers, share_pct AS market_share_pct, company_rank,
       previous_share_pct, previous_rank
FROM weeks LEFT JOIN shifted USING (week_start, terminal_id, company_id)

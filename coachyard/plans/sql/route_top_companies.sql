WITH ranked AS (
    SELECT origin_city_id, terminal_id, time_band, company_id, sum(passengers)::BIGINT AS total_passengers,
           sum(sum(passengers)) OVER market AS market_passengers,
           (row_number() OVER (market ORDER BY sum(passengers) DESC, company_id))::INT AS company_rank
    FROM ${timed_trips}
    GROUP BY origin_city_id, terminal_id, time_band, company_id
    WINDOW market AS (PARTITION BY origin_city_id, terminal_id, time_band)
)
SELECT origin_city_id, terminal_id, time_band, company_rank, company_id, total_passengers, share_pct
FROM ${shares}
WHERE company_rank <= 3

-- Adds `share_pct` to a relation `ranked` that holds each company's passengers and those of its market.
SELECT *,
       (sign(total_passengers) * sign(market_passengers)
        * ((20000 * abs(total_passengers) + abs(market_passengers)) // nullif(2 * abs(market_passengers), 0)))::BIGINT
       / 100 AS share_pct
FROM ranked

-- Ranks the companies of each terminal in a relation `named` of trips.
WITH ranked AS (
    SELECT terminal_name, company_name, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers,
           sum(sum(passengers)) OVER (PARTITION BY terminal_name) AS market_passengers,
           row_number() OVER (PARTITION BY terminal_name ORDER BY sum(passengers) DESC, company_name) AS place
    FROM named
    GROUP BY terminal_name, company_name
)
SELECT terminal_name, place::INT AS company_rank, company_name, total_trips, total_passengers,
       share_pct AS market_share_pct
FROM ${shares}

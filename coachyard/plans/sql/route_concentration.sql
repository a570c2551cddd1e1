WITH companies_on_route AS (
    SELECT origin_city_id, terminal_id, sum(passengers) AS carried,
           100 * carried / sum(carried) OVER (PARTITION BY origin_city_id, terminal_id) AS part
    FROM trips
    WHERE passengers > 0
    GROUP BY origin_city_id, terminal_id, company_id
)
SELECT origin_city_id, terminal_id, count(*) AS company_count, sum(carried)::BIGINT AS total_passengers,
       max(part) AS leader_share_pct, sum(part * part) AS hhi
FROM companies_on_route
GROUP BY origin_city_id, terminal_id

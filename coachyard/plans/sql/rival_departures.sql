WITH counted AS (
    SELECT origin_city_id, terminal_id, company_id, (
        SELECT count(*) FROM trips AS other
        WHERE other.origin_city_id = own.origin_city_id AND other.terminal_id = own.terminal_id
          AND other.company_id != own.company_id AND abs(date_diff('minute', own.departed_at, other.departed_at)) <= 10
    ) AS rivals
    FROM trips AS own
)
SELECT origin_city_id, terminal_id, company_id, count(*) AS total_trips,
       count(*) FILTER (rivals > 0) AS contested_trips, sum(rivals)::BIGINT AS rival_pairs
FROM counted
GROUP BY origin_city_id, terminal_id, company_id

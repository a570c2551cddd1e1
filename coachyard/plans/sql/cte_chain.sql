SELECT terminal_id, count(*) AS company_count, max(pairs.total_passengers) AS leader_passengers,
       sum(pairs.total_passengers)::BIGINT AS total_passengers,
       (sum(pairs.total_passengers) - leader_passengers)::BIGINT AS other_passengers
FROM ${group_count_sum} AS pairs
GROUP BY terminal_id

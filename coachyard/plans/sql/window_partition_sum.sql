SELECT terminal_id, company_id, total_passengers,
       (sum(total_passengers) OVER (PARTITION BY terminal_id))::BIGINT AS terminal_passengers
FROM ${group_count_sum}

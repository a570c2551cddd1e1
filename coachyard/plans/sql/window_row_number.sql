SELECT terminal_id, company_id, total_passengers,
       row_number() OVER (PARTITION BY terminal_id ORDER BY total_passengers DESC, company_id) AS company_rank
FROM ${group_count_sum}

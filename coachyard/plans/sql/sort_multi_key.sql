SELECT * FROM ${group_count_sum} ORDER BY terminal_id, total_passengers DESC, company_id

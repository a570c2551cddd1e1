WITH named AS ${star_join} SELECT * FROM ${company_ranking} ORDER BY terminal_name, company_rank

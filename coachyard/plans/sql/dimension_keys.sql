SELECT member_id AS company_id, name FROM ${build_dimension} WHERE dimension = 'companies'

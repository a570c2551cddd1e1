SELECT DISTINCT company_name FROM ${present_values} WHERE company_name IS NOT NULL

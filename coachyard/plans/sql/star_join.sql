SELECT trip_id, terminals.name AS terminal_name, companies.name AS company_name, passengers
FROM trips JOIN terminals USING (terminal_id) JOIN companies USING (company_id)

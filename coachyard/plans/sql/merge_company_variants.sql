WITH folded AS (
    SELECT company_id, (SELECT count(*) FROM trips WHERE trips.company_id = companies.company_id) AS trips_before,
           regexp_replace(translate(lower(name), 'áéíóúüñ', 'aeiouun'), '[\x{0300}-\x{036F}]', '', 'g') AS plain,
           trim(regexp_replace(plain, ' +', ' ', 'g'), ' ') AS folded_name
    FROM companies
)
SELECT company_id, folded_name, min(company_id) OVER variants AS surviving_id, trips_before,
       CASE WHEN company_id = surviving_id THEN sum(trips_before) OVER variants ELSE 0 END::BIGINT AS trips_after
FROM folded
WINDOW variants AS (PARTITION BY folded_name)

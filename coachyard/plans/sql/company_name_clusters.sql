WITH RECURSIVE spelled AS (
    SELECT company_id, lower(name) AS text,
           [lower(name)[:place - 1] || lower(name)[place + 1:] FOR place IN range(1, length(name) + 1)] AS shortened
    FROM companies
), links AS (
    SELECT a.company_id AS here, b.company_id AS there
    FROM spelled AS a JOIN spelled AS b ON abs(length(a.text) - length(b.text)) <= 1
    WHERE a.text = b.text OR a.text IN b.shortened OR b.text IN a.shortened
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
), reached (company_id, other) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT company_id, there FROM reached JOIN links ON here = other
)
SELECT company_id, name, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached JOIN companies USING (company_id)
GROUP BY company_id, name

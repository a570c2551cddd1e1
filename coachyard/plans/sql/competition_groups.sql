WITH RECURSIVE served AS ${services}, links AS (
    SELECT DISTINCT a.company_id AS here, b.company_id AS there
    FROM served AS a JOIN served AS b USING (origin_city_id, terminal_id)
), reached (company_id, other) AS (
    SELECT here, there FROM links
    UNION
    SELECT company_id, there FROM reached JOIN links ON here = other
)
SELECT reached.company_id, min(other) AS group_id, count(DISTINCT other) AS group_companies,
       count(DISTINCT (origin_city_id, terminal_id)) AS group_routes
FROM reached JOIN served ON served.company_id = other
GROUP BY reached.company_id

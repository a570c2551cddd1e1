WITH networks AS (SELECT *, count(*) OVER (PARTITION BY company_id) AS routes FROM ${services}), pairs AS (
    SELECT own.company_id, other.company_id AS rival_id, count(*) AS shared_routes,
           count(*) / (own.routes + other.routes - count(*)) AS overlap
    FROM networks AS own JOIN networks AS other USING (origin_city_id, terminal_id)
    WHERE own.company_id != other.company_id
    GROUP BY own.company_id, other.company_id, own.routes, other.routes
)
SELECT company_id, (row_number() OVER (PARTITION BY company_id ORDER BY overlap DESC, rival_id))::INT AS rival_rank,
       rival_id, shared_routes, overlap
FROM pairs
QUALIFY rival_rank <= 3

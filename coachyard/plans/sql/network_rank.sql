WITH RECURSIVE links AS (
    SELECT company_id, origin_city_id, count(*) AS weight FROM trips GROUP BY company_id, origin_city_id
), arcs (node_type, node_id, next_type, next_id, part) AS (
    SELECT 'company', company_id, 'city', origin_city_id, weight / sum(weight) OVER (PARTITION BY company_id)
    FROM links
    UNION ALL
    SELECT 'city', origin_city_id, 'company', company_id, weight / sum(weight) OVER (PARTITION BY origin_city_id)
    FROM links
), scores (iteration, node_type, node_id, score) AS (
    SELECT 0, node_type, node_id, 1 / count(*) OVER () FROM arcs GROUP BY node_type, node_id
    UNION ALL
    SELECT iteration + 1, next_type, next_id, 0.15 / count(*) OVER () + 0.85 * sum(score * part)
    FROM scores JOIN arcs USING (node_type, node_id)
    WHERE iteration < 20
    GROUP BY iteration, next_type, next_id
)
SELECT node_type, node_id, score FROM scores WHERE iteration = 20

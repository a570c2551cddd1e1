WITH levels AS (
    SELECT CASE grouping(subregion, origin_city) WHEN 0 THEN 'city' WHEN 1 THEN 'subregion' ELSE 'all' END AS grain,
           subregion, origin_city, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers,
           count(DISTINCT company_id) AS company_count
    FROM trips JOIN ${named_cities} USING (origin_city_id)
    GROUP BY ROLLUP (subregion, origin_city)
)
SELECT *, 100 * total_passengers / (
    SELECT nullif(parent.total_passengers, 0) FROM levels AS parent
    WHERE child.grain = 'subregion' AND parent.grain = 'all'
       OR child.grain = 'city' AND parent.grain = 'subregion' AND parent.subregion = child.subregion
) AS parent_share_pct
FROM levels AS child

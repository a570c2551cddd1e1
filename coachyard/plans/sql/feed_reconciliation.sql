WITH feed AS (
    SELECT terminal_name, company_name, subregion, origin_city, vehicle_class, departed_at, arrived_at, passengers
    FROM ${usable_arrivals}
), stored AS (
    SELECT terminal_name, company_name, subregion, origin_city, vehicle_class, departed_at, arrived_at, passengers
    FROM ${export_trip_details}
), sorted AS (
    SELECT *, 'both' AS side FROM (SELECT * FROM feed INTERSECT ALL SELECT * FROM stored)
    UNION ALL
    SELECT *, 'feed' FROM (SELECT * FROM feed EXCEPT ALL SELECT * FROM stored)
    UNION ALL
    SELECT *, 'stored' FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM feed)
)
SELECT arrived_at::DATE AS arrival_date, terminal_name, count(*) FILTER (side = 'both') AS matched,
       count(*) FILTER (side = 'feed') AS feed_only, count(*) FILTER (side = 'stored') AS stored_only
FROM sorted
GROUP BY arrival_date, terminal_name

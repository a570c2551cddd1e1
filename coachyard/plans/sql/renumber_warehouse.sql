WITH stored AS (
    SELECT dimension AS table_name, member_id AS old_id FROM ${all_members} WHERE dimension != 'cities'
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, city_id AS old_id, subregion_id FROM cities
    UNION ALL BY NAME
    SELECT 'trips' AS table_name, trip_id AS old_id, terminal_id, company_id, origin_city_id, vehicle_class_id FROM trips
    UNION ALL BY NAME
    SELECT 'daily_stats' AS table_name, stat_id AS old_id, terminal_id, company_id FROM daily_stats
), ids AS (
    SELECT table_name, old_id, row_number() OVER (PARTITION BY table_name ORDER BY old_id) AS new_id FROM stored
)
SELECT table_name, old_id, new_id,
       (SELECT new_id::INT FROM ids WHERE table_name = 'terminals' AND old_id = stored.terminal_id) AS terminal_id,
       (SELECT new_id::INT FROM ids WHERE table_name = 'companies' AND old_id = stored.company_id) AS company_id,
       (SELECT new_id::INT FROM ids WHERE table_name = 'cities' AND old_id = stored.origin_city_id) AS origin_city_id,
       (SELECT new_id::INT FROM ids WHERE table_name = 'vehicle_classes' AND old_id = stored.vehicle_class_id)
           AS vehicle_class_id,
       (SELECT new_id::INT FROM ids WHERE table_name = 'subregions' AND old_id = stored.subregion_id) AS subregion_id
FROM stored JOIN ids USING (table_name, old_id)

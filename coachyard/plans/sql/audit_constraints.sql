WITH all_trips AS (
    SELECT * FROM trips UNION ALL SELECT * EXCLUDE (batch_id, staged_at) FROM staged_trips
), all_rows (table_name, id, natural_key, not_null, foreign_key, domain) AS (
    SELECT dimension, member_id, name || CASE dimension WHEN 'cities' THEN '/' || parent_id ELSE '' END,
           member_id IS NULL OR name IS NULL OR dimension = 'cities' AND parent_id IS NULL,
           parent_id NOT IN (SELECT subregion_id FROM subregions) AND parent_id IS NOT NULL,
           length(name) > CASE dimension WHEN 'companies' THEN 255 ELSE 100 END
    FROM ${all_members}
    UNION ALL
    SELECT 'trips', trip_id, NULL,
           trip_id + terminal_id + company_id + origin_city_id + vehicle_class_id + passengers IS NULL
           OR arrived_at - departed_at IS NULL,
           terminal_id NOT IN (SELECT terminal_id FROM terminals)
           OR company_id NOT IN (SELECT company_id FROM companies)
           OR origin_city_id NOT IN (SELECT city_id FROM cities)
           OR vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes),
           passengers NOT BETWEEN -2147483648 AND 2147483647
    FROM all_trips
    UNION ALL
    SELECT 'daily_stats', stat_id, arrival_date || '/' || terminal_id || '/' || company_id,
           stat_id + terminal_id + company_id + total_trips + total_passengers IS NULL
           OR arrival_date IS NULL OR updated_at IS NULL,
           terminal_id NOT IN (SELECT terminal_id FROM terminals)
           OR company_id NOT IN (SELECT company_id FROM companies),
           false
    FROM daily_stats
), broken AS (
    SELECT table_name, not_null, foreign_key, domain,
           count(id) OVER (PARTITION BY table_name, id) > 1 AS primary_key,
           count(natural_key) OVER (PARTITION BY table_name, natural_key) > 1 AS "unique"
    FROM all_rows
    UNION ALL
    SELECT unnest(['terminals', 'companies', 'subregions', 'cities', 'vehicle_classes', 'trips', 'daily_stats']),
           false, false, false, false, false
)
SELECT table_name, rule_name, count(*) FILTER (is_broken) AS violating_rows
FROM (UNPIVOT broken ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule_name VALUE is_broken)
GROUP BY table_name, rule_name

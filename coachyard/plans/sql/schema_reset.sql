WITH sizes (table_name, rows_before) AS (
    SELECT 'terminals', count(*) FROM terminals
    UNION ALL SELECT 'companies', count(*) FROM companies
    UNION ALL SELECT 'subregions', count(*) FROM subregions
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'vehicle_classes', count(*) FROM vehicle_classes
    UNION ALL SELECT 'trips', count(*) FROM trips
    UNION ALL SELECT 'daily_stats', count(*) FROM daily_stats
)
SELECT table_name, column_name, ordinal_position::INT AS column_position, rows_before, 0::BIGINT AS rows_after
FROM sizes JOIN information_schema.columns USING (table_name)

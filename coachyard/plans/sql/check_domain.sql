SELECT 'arrivals' AS table_name, column_name, bad_value, count(*) AS row_count
FROM (
    UNPIVOT arrivals ON terminal_name, company_name, subregion, origin_city, vehicle_class
    INTO NAME column_name VALUE bad_value
)
WHERE length(bad_value) > CASE column_name WHEN 'company_name' THEN 255 ELSE 100 END
GROUP BY column_name, bad_value
UNION ALL
SELECT 'staged_trips', 'passengers', passengers::TEXT, count(*)
FROM staged_trips
WHERE passengers NOT BETWEEN -2147483648 AND 2147483647
GROUP BY passengers

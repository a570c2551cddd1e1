-- Types a relation `records` whose missing fields are null.
WITH typed AS (
    SELECT file_id, line_no, received_at,
           CASE WHEN length(terminal_name) <= 100 THEN terminal_name END AS terminal_name,
           CASE WHEN length(company_name) <= 255 THEN company_name END AS company_name,
           CASE WHEN length(subregion) <= 100 THEN subregion END AS subregion,
           CASE WHEN length(origin_city) <= 100 THEN origin_city END AS origin_city,
           CASE WHEN length(vehicle_class) <= 100 THEN vehicle_class END AS vehicle_class,
           CASE WHEN regexp_full_match(departed_at, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
                THEN try_strptime(departed_at, '%d/%m/%Y %H:%M') END AS departed_at,
           CASE WHEN regexp_full_match(arrived_at, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
                THEN try_strptime(arrived_at, '%d/%m/%Y %H:%M') END AS arrived_at,
           CASE WHEN regexp_full_match(passengers, '-?\d+(\.\d+)?')
                THEN try_cast(try_cast(passengers AS DECIMAL(38, 0)) AS INT) END AS passengers,
           list_count([records.terminal_name, records.company_name, records.subregion, records.origin_city,
                       records.vehicle_class, records.departed_at, records.arrived_at, records.passengers]) AS given
    FROM records
), counted AS (
    SELECT *, list_count([terminal_name, company_name, subregion, origin_city, vehicle_class,
                          departed_at::TEXT, arrived_at::TEXT, passengers::TEXT]) AS valid
    FROM typed
)
SELECT * EXCLUDE (given, valid), given < 8 AS incomplete,
       CASE WHEN valid < given THEN 'malformed' WHEN given < 8 THEN 'incomplete' ELSE 'usable' END AS status,
       bool_and(valid = given) OVER (PARTITION BY file_id) AS in_sound_file
FROM counted

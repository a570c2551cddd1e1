WITH counts AS (
    SELECT count(DISTINCT terminal_name) AS terminals, count(DISTINCT company_name) AS companies,
           count(DISTINCT subregion) AS subregions, count(DISTINCT vehicle_class) AS vehicle_classes,
           count(DISTINCT (origin_city, subregion)) FILTER (origin_city || subregion IS NOT NULL) AS cities,
           count(*) FILTER (NOT incomplete) AS trips,
           count(*) AS records_read, count(*) FILTER (incomplete) AS records_dropped
    FROM ${typed_files}
    WHERE in_sound_file
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME item VALUE row_count)
UNION ALL
SELECT 'files_refused', count(*) FROM ${validate_files} WHERE status != 'sound'

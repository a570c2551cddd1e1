WITH picked AS (
    SELECT file_id, record_no, fields[places[1]] AS terminal_name, fields[places[2]] AS company_name,
           fields[places[3]] AS subregion, fields[places[4]] AS origin_city, fields[places[5]] AS vehicle_class,
           fields[places[6]] AS departed_at, fields[places[7]] AS arrived_at, fields[places[8]] AS passengers
    FROM ${file_lines} JOIN ${file_headers} USING (file_id)
    WHERE record_no > 0
)
SELECT file_id, record_no,
       CASE WHEN COLUMNS(* EXCLUDE (file_id, record_no)) NOT IN ${missing_tokens}
            THEN COLUMNS(* EXCLUDE (file_id, record_no)) END
FROM picked

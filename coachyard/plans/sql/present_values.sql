-- The incoming records with null for every missing field.
SELECT file_id, line_no, received_at,
       CASE WHEN COLUMNS(* EXCLUDE (file_id, line_no, received_at)) NOT IN ${missing_tokens}
            THEN COLUMNS(* EXCLUDE (file_id, line_no, received_at)) END
FROM arrivals

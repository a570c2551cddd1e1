WITH readable AS (
    SELECT file_id, count(line_no) AS record_count, count(*) FILTER (incomplete) AS incomplete_records,
           count(*) FILTER (status = 'malformed') AS malformed_records,
           min(line_no) FILTER (status = 'malformed') AS first_malformed_record
    FROM ${file_headers} LEFT JOIN ${typed_files} USING (file_id)
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN malformed_records > 0 THEN 'malformed' WHEN malformed_records = 0 THEN 'sound' ELSE 'bad_header' END
           AS status,
       record_count, incomplete_records, malformed_records, first_malformed_record
FROM arrival_files LEFT JOIN readable USING (file_id)

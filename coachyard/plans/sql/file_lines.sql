-- Every record of every well-formed delivered file as a list of fields. The header is record 0.
WITH listed AS (
    SELECT file_id, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM arrival_files
), numbered AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM listed
)
SELECT file_id, record_no::INT AS record_no,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ';', '((?:"[^"]*"|[^";])*);', 1)] AS fields
FROM numbered

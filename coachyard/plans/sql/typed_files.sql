WITH records AS (SELECT *, record_no AS line_no, NULL AS received_at FROM ${csv_scan})
SELECT * FROM ${typed_records}

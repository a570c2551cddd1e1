WITH nulls AS (
    SELECT batch_id, count(*) AS batch_rows, count(*) - count(COLUMNS(* EXCLUDE (batch_id, staged_at)))
    FROM staged_trips
    GROUP BY batch_id
)
SELECT batch_id, column_name, null_rows, batch_rows
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (batch_id, batch_rows)) INTO NAME column_name VALUE null_rows)
WHERE null_rows > 0

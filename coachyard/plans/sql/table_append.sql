WITH checked AS (
    SELECT batch_id,
           NOT is_valid OR count(*) OVER (PARTITION BY trip_id) > 1 OR trip_id IN (SELECT trip_id FROM trips)
               AS violates
    FROM ${checked_staged_trips}
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (violates) AS violating_rows,
       CASE WHEN violating_rows = 0 THEN row_count ELSE 0 END AS appended_rows
FROM checked
GROUP BY batch_id

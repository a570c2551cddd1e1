WITH files AS (
    SELECT file_id, min(received_at)::DATE != DATE '2024-12-26' AS stays FROM arrivals GROUP BY file_id
), totals AS (
    SELECT arrived_at::DATE AS arrival_date, terminal_name, company_name, count(*) FILTER (stays) AS total_trips,
           coalesce(sum(passengers) FILTER (stays), 0)::BIGINT AS total_passengers,
           sum(date_diff('minute', departed_at, arrived_at)) FILTER (stays) AS minutes, bool_and(stays) AS is_untouched
    FROM ${usable_arrivals} JOIN files USING (file_id)
    WHERE in_sound_file
    GROUP BY arrival_date, terminal_name, company_name
)
SELECT * EXCLUDE (minutes, is_untouched),
       (sign(minutes) * ((2 * abs(minutes) + total_trips) // nullif(2 * total_trips, 0)))::INT AS avg_minutes,
       if(is_untouched, TIMESTAMP '2025-01-15', TIMESTAMP '2025-01-16') AS updated_at
FROM totals

WITH loaded AS (
    SELECT *, date_diff('minute', departed_at, arrived_at) AS minutes
    FROM ${typed_files}
    WHERE in_sound_file AND status = 'usable' AND arrived_at::DATE = DATE '2024-12-25'
)
SELECT terminal_name, company_name, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers,
       (sign(sum(minutes)) * ((2 * abs(sum(minutes)) + count(*)) // (2 * count(*))))::INT AS avg_minutes,
       TIMESTAMP '2025-01-15' AS updated_at
FROM loaded
GROUP BY terminal_name, company_name
ORDER BY terminal_name, total_passengers DESC, company_name

WITH appended AS (
    SELECT arrived_at::DATE AS arrival_date, terminal_name, company_name, passengers,
           date_diff('minute', departed_at, arrived_at) AS minutes
    FROM ${load_increment_without_ids}
), touched AS (
    SELECT * FROM appended
    UNION ALL
    SELECT arrival_date, terminal_name, company_name, passengers, duration_minutes
    FROM ${export_trip_details} SEMI JOIN appended USING (arrival_date)
)
SELECT arrival_date, terminal_name, company_name, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers,
       (sign(sum(minutes)) * ((2 * abs(sum(minutes)) + count(*)) // (2 * count(*))))::INT AS avg_minutes,
       TIMESTAMP '2025-01-15' AS updated_at
FROM touched
GROUP BY arrival_date, terminal_name, company_name
UNION ALL
SELECT * FROM ${named_summary} ANTI JOIN touched USING (arrival_date, terminal_name, company_name)

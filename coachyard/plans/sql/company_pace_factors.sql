WITH RECURSIVE used AS (SELECT * FROM ${timed_trips} WHERE duration_minutes BETWEEN 1 AND 1440),
factors (iteration, company_id, trip_count, pace_factor) AS (
    SELECT 0, company_id, count(*), 1::DOUBLE FROM used GROUP BY company_id
    UNION ALL
    SELECT iteration + 1, company_id, count(*), sum(duration_minutes) / sum(base)
    FROM (
        SELECT *, sum(duration_minutes) OVER route / sum(pace_factor) OVER route AS base
        FROM used JOIN factors USING (company_id)
        WINDOW route AS (PARTITION BY origin_city_id, terminal_id)
    )
    WHERE iteration < 10
    GROUP BY iteration, company_id
)
SELECT company_id, trip_count, pace_factor FROM factors WHERE iteration = 10

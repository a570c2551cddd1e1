SELECT origin_city_id, terminal_id, count(*) FILTER (time_band = 'Pico') AS peak_trips,
       count(*) FILTER (time_band = 'Valle') AS offpeak_trips,
       avg(duration_minutes) FILTER (time_band = 'Pico') AS peak_minutes,
       avg(duration_minutes) FILTER (time_band = 'Valle') AS offpeak_minutes,
       peak_minutes / offpeak_minutes AS peak_ratio
FROM ${timed_trips}
WHERE duration_minutes BETWEEN 1 AND 1440
GROUP BY origin_city_id, terminal_id

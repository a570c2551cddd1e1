SELECT *, arrived_at::DATE AS arrival_date, hour(arrived_at)::INT AS arrival_hour,
       CASE WHEN hour(arrived_at) IN (6, 7, 8, 9, 16, 17, 18, 19) THEN 'Pico' ELSE 'Valle' END AS time_band,
       date_diff('minute', departed_at, arrived_at) AS duration_minutes
FROM trips

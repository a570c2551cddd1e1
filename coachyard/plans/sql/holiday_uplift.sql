SELECT origin_city_id, terminal_id,
       coalesce(sum(passengers) FILTER (arrival_date = DATE '2024-12-25'), 0)::BIGINT AS holiday_passengers,
       (sum(passengers) - holiday_passengers) / 4 AS usual_passengers,
       CASE WHEN usual_passengers > 0 THEN holiday_passengers / usual_passengers END AS uplift
FROM ${timed_trips}
WHERE DATE '2024-12-25' - arrival_date IN (0, 7, 14, 21, 28)
GROUP BY origin_city_id, terminal_id

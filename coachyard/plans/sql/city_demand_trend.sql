WITH calendar AS (
    SELECT origin_city_id,
           unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM ${timed_trips}
    GROUP BY origin_city_id
), filled AS (
    SELECT origin_city_id, arrival_date, coalesce(sum(passengers), 0)::BIGINT AS passengers
    FROM calendar LEFT JOIN ${timed_trips} USING (origin_city_id, arrival_date)
    GROUP BY origin_city_id, arrival_date
)
SELECT *, CASE WHEN count(*) OVER seven_days = 7 THEN avg(passengers) OVER seven_days END AS mean_7_days,
       lag(passengers, 7) OVER (PARTITION BY origin_city_id ORDER BY arrival_date) AS week_ago_passengers,
       (sum(passengers) OVER (PARTITION BY origin_city_id, last_day(arrival_date) ORDER BY arrival_date))::BIGINT
           AS month_to_date
FROM filled
WINDOW seven_days AS (PARTITION BY origin_city_id ORDER BY arrival_date ROWS 6 PRECEDING)

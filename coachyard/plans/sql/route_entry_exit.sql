SELECT origin_city_id, terminal_id, company_id, count(*) FILTER (month(arrived_at) = 11) AS trips_before,
       count(*) FILTER (month(arrived_at) = 12) AS trips_after,
       sum(CASE month(arrived_at) WHEN 12 THEN passengers ELSE -passengers::BIGINT END)::BIGINT AS passenger_change,
       CASE WHEN trips_before = 0 THEN 'entered' WHEN trips_after = 0 THEN 'left' ELSE 'stayed' END AS status
FROM trips
WHERE year(arrived_at) = 2024 AND month(arrived_at) >= 11
GROUP BY origin_city_id, terminal_id, company_id

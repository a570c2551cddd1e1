-- The 100 busiest routes in a relation `named` of trips.
SELECT (rank() OVER (ORDER BY sum(passengers) DESC))::INT AS route_rank, origin_city, terminal_name,
       sum(passengers)::BIGINT AS total_passengers,
       sum(passengers * (hour(arrived_at) IN (6, 7, 8, 9, 16, 17, 18, 19))::INT)::BIGINT AS peak_passengers,
       total_passengers - peak_passengers AS offpeak_passengers,
       peak_passengers - offpeak_passengers AS peak_minus_offpeak
FROM named
GROUP BY origin_city, terminal_name
ORDER BY total_passengers DESC, origin_city, terminal_name
LIMIT 100

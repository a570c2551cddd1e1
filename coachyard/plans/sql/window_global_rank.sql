SELECT origin_city_id, terminal_id, total_passengers, rank() OVER (ORDER BY total_passengers DESC) AS route_rank
FROM ${conditional_pivot}

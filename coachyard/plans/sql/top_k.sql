SELECT origin_city_id, terminal_id, total_passengers
FROM ${conditional_pivot}
ORDER BY total_passengers DESC, origin_city_id, terminal_id
LIMIT 100

SELECT *, row_number() OVER busiest_first AS route_position,
       (sum(total_passengers) OVER busiest_first)::BIGINT AS cumulative_passengers,
       100 * cumulative_passengers / nullif(sum(total_passengers) OVER (), 0) AS cumulative_pct
FROM ${window_global_rank}
WINDOW busiest_first AS (ORDER BY total_passengers DESC, origin_city_id, terminal_id)

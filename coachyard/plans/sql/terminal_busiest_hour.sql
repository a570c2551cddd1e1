WITH spans AS (SELECT DISTINCT terminal_id, arrived_at AS span_start FROM trips)
SELECT terminal_id, span_start::DATE AS arrival_date, span_start, count(*) AS span_trips,
       sum(passengers)::BIGINT AS span_passengers
FROM spans JOIN trips USING (terminal_id)
WHERE arrived_at >= span_start AND arrived_at < span_start + INTERVAL 60 MINUTES
GROUP BY terminal_id, span_start
QUALIFY row_number() OVER (PARTITION BY terminal_id, arrival_date ORDER BY span_trips DESC, span_start) = 1

SELECT origin_city_id, terminal_id,
       coalesce(sum(passengers) FILTER (time_band = 'Pico'), 0)::BIGINT AS peak_passengers,
       coalesce(sum(passengers) FILTER (time_band = 'Valle'), 0)::BIGINT AS offpeak_passengers,
       sum(passengers)::BIGINT AS total_passengers
FROM ${timed_trips}
GROUP BY ALL

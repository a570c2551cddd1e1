SELECT count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers FROM ${filter_day_group}

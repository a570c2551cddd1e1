SELECT terminal_name, vehicle_class, time_band, count(*) AS total_trips, sum(passengers)::BIGINT AS total_passengers,
       count(*) FILTER (passengers = 0) AS empty_trips, avg(passengers) AS passengers_per_trip
FROM ${export_trip_details}
GROUP BY CUBE (terminal_name, vehicle_class, time_band)
HAVING count(*) > 0

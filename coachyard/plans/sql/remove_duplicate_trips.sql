SELECT trip_id,
       min(trip_id) OVER (
           PARTITION BY terminal_id, company_id, origin_city_id, vehicle_class_id, departed_at, arrived_at, passengers
       ) AS kept_trip_id,
       arrived_at::DATE AS arrival_date, passengers
FROM trips
QUALIFY trip_id != kept_trip_id

SELECT trip_id, count(*) AS staged_rows,
       (SELECT count(*) FROM trips WHERE trips.trip_id = staged_trips.trip_id) AS stored_rows,
       count(DISTINCT (terminal_id, company_id, origin_city_id, vehicle_class_id, departed_at, arrived_at, passengers))
           AS staged_versions,
       min(batch_id) AS first_batch_id
FROM staged_trips
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING count(*) > 1 OR trip_id IN (SELECT trip_id FROM trips)

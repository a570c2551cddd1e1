SELECT trip_id, terminals.name AS terminal_name, companies.name AS company_name, subregion, origin_city,
       vehicle_classes.name AS vehicle_class, departed_at, arrived_at, passengers, arrival_date, arrival_hour,
       time_band, duration_minutes
FROM ${timed_trips}
JOIN terminals USING (terminal_id)
JOIN companies USING (company_id)
JOIN ${named_cities} USING (origin_city_id)
JOIN vehicle_classes USING (vehicle_class_id)

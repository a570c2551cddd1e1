SELECT file_id, line_no, terminal_id, company_id, origin_city_id, vehicle_class_id, departed_at, arrived_at, passengers
FROM ${usable_arrivals}
JOIN ${named_cities} USING (origin_city, subregion)
JOIN terminals ON terminals.name = terminal_name
JOIN companies ON companies.name = company_name
JOIN vehicle_classes ON vehicle_classes.name = vehicle_class
WHERE in_sound_file

SELECT terminal_name, company_name, subregion, origin_city, vehicle_class, departed_at, arrived_at, passengers
FROM ${usable_arrivals}
WHERE in_sound_file

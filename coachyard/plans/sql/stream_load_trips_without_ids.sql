SELECT file_id, terminal_name, company_name, subregion, origin_city, vehicle_class, departed_at, arrived_at, passengers
FROM ${typed_files}
WHERE in_sound_file AND status = 'usable'

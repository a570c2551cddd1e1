SELECT * EXCLUDE (received_at, incomplete, in_sound_file) FROM ${typed_arrivals}

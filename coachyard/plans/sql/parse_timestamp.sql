SELECT file_id, line_no, departed_at, arrived_at FROM ${typed_arrivals}

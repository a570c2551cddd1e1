SELECT * EXCLUDE (received_at) FROM ${present_values} WHERE COLUMNS(*) IS NOT NULL

WITH records AS ${present_values} SELECT * FROM ${typed_records}

SELECT * FROM ${typed_arrivals} WHERE status = 'usable'

SELECT * FROM trips WHERE arrived_at::DATE = DATE '2024-12-25'

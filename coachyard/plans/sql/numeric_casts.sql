SELECT arrivals.passengers AS text, count(*) AS row_count, typed.passengers
FROM arrivals JOIN ${typed_arrivals} AS typed USING (file_id, line_no)
GROUP BY arrivals.passengers, typed.passengers

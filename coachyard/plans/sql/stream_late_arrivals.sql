SELECT file_id, line_no, terminal_name, arrived_at,
       max(arrived_at) OVER (
           PARTITION BY terminal_name ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
       ) AS newest_known,
       date_diff('minute', arrived_at, newest_known) AS minutes_behind
FROM ${usable_arrivals}
QUALIFY minutes_behind > 1440

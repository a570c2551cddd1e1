SELECT company_id, count(*) AS total_trips, count(*) FILTER (duration_minutes <= 0) AS nonpositive_durations,
       count(*) FILTER (duration_minutes > 1440) AS overlong_durations,
       count(*) FILTER (passengers < 0) AS negative_counts,
       count(*) FILTER (duration_minutes NOT BETWEEN 1 AND 1440 OR passengers < 0) AS flagged_trips,
       avg(duration_minutes) AS mean_minutes,
       avg(duration_minutes) FILTER (duration_minutes BETWEEN 1 AND 1440 AND passengers >= 0) AS clean_mean_minutes
FROM ${timed_trips}
GROUP BY company_id

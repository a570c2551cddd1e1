SELECT terminal_id, company_id, avg(duration_minutes) AS mean_minutes FROM ${timed_trips} GROUP BY ALL

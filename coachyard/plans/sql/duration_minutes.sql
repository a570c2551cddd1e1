SELECT trip_id, duration_minutes FROM ${timed_trips}

SELECT count(*) + (SELECT count(*) FROM trips) AS total_trips, count(*) + (SELECT count(*) FROM trips) AS distinct_ids
FROM ${build_fact_without_ids}

WITH winners AS (
    SELECT * FROM ${checked_staged_trips}
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trip_id
        ORDER BY staged_at DESC, batch_id DESC, terminal_id DESC, company_id DESC, origin_city_id DESC,
                 vehicle_class_id DESC, departed_at DESC, arrived_at DESC, passengers DESC
    )
)
SELECT trip_id, coalesce(trips.terminal_id, winners.terminal_id) AS terminal_id,
       coalesce(trips.company_id, winners.company_id) AS company_id,
       coalesce(trips.origin_city_id, winners.origin_city_id) AS origin_city_id,
       coalesce(trips.vehicle_class_id, winners.vehicle_class_id) AS vehicle_class_id,
       winners.departed_at, winners.arrived_at, winners.passengers::INT AS passengers,
       CASE WHEN trips.arrived_at IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM winners LEFT JOIN trips USING (trip_id)

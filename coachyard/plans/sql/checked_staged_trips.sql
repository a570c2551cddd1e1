SELECT *,
       coalesce(
           trip_id IS NOT NULL AND departed_at IS NOT NULL AND arrived_at IS NOT NULL
           AND passengers BETWEEN -2147483648 AND 2147483647
           AND terminal_id IN (SELECT terminal_id FROM terminals)
           AND company_id IN (SELECT company_id FROM companies)
           AND origin_city_id IN (SELECT city_id FROM cities)
           AND vehicle_class_id IN (SELECT vehicle_class_id FROM vehicle_classes),
           false
       ) AS is_valid
FROM staged_trips

SELECT dimension, member_id, name
FROM ${all_members}
WHERE NOT CASE dimension
    WHEN 'terminals' THEN member_id IN (SELECT terminal_id FROM trips)
    WHEN 'companies' THEN member_id IN (SELECT company_id FROM trips)
    WHEN 'cities' THEN member_id IN (SELECT origin_city_id FROM trips)
    WHEN 'vehicle_classes' THEN member_id IN (SELECT vehicle_class_id FROM trips)
    ELSE member_id IN (SELECT subregion_id FROM trips JOIN cities ON city_id = origin_city_id)
END

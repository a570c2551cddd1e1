-- The members of all five dimensions.
SELECT 'cities' AS dimension, city_id AS member_id, name, subregion_id AS parent_id FROM cities
UNION ALL SELECT 'terminals', terminal_id, name, NULL FROM terminals
UNION ALL SELECT 'companies', company_id, name, NULL FROM companies
UNION ALL SELECT 'subregions', subregion_id, name, NULL FROM subregions
UNION ALL SELECT 'vehicle_classes', vehicle_class_id, name, NULL FROM vehicle_classes

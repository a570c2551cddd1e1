SELECT city_id AS origin_city_id, cities.name AS origin_city, subregions.name AS subregion
FROM cities JOIN subregions USING (subregion_id)

SELECT city_id AS origin_city_id, name AS origin_city, subregion_id FROM cities

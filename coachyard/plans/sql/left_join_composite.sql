SELECT file_id, line_no, origin_city, subregion, origin_city_id
FROM ${present_values} LEFT JOIN ${named_cities} USING (origin_city, subregion)

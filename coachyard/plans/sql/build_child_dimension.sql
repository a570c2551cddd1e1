SELECT origin_city AS city_name, subregion, false AS is_new, origin_city_id AS city_id FROM ${named_cities}
UNION ALL
SELECT origin_city, subregion, true,
       (SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY min([file_id, line_no]))
FROM ${typed_arrivals} ANTI JOIN ${named_cities} USING (origin_city, subregion)
WHERE origin_city IS NOT NULL AND subregion IS NOT NULL
GROUP BY origin_city, subregion

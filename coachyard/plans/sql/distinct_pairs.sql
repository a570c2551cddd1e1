SELECT DISTINCT origin_city, subregion FROM ${present_values} WHERE origin_city IS NOT NULL AND subregion IS NOT NULL

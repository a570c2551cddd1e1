WITH named AS ${export_trip_details} SELECT * FROM ${route_ranking} ORDER BY route_rank, origin_city, terminal_name

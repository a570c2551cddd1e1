-- Each valid name of a flat dimension in each incoming record.
SELECT dimension, name, file_id, line_no, received_at
FROM (
    SELECT file_id, line_no, received_at,
           unnest(['terminals', 'companies', 'subregions', 'vehicle_classes']) AS dimension,
           unnest([terminal_name, company_name, subregion, vehicle_class]) AS name
    FROM ${typed_arrivals}
)
WHERE name IS NOT NULL

WITH fields AS (
    SELECT file_id, line_no,
           unnest(['terminal_name', 'company_name', 'subregion', 'origin_city', 'vehicle_class',
                   'departed_at', 'arrived_at', 'passengers']) AS field_name,
           unnest([raw.terminal_name, raw.company_name, raw.subregion, raw.origin_city, raw.vehicle_class,
                   raw.departed_at, raw.arrived_at, raw.passengers]) AS raw_value,
           unnest([typed.terminal_name, typed.company_name, typed.subregion, typed.origin_city, typed.vehicle_class,
                   typed.departed_at::TEXT, typed.arrived_at::TEXT, typed.passengers::TEXT]) AS parsed
    FROM arrivals AS raw JOIN ${typed_arrivals} AS typed USING (file_id, line_no)
)
SELECT file_id, line_no, field_name,
       CASE WHEN raw_value IS NULL OR raw_value IN ${missing_tokens} THEN 'missing'
            WHEN field_name = 'passengers' THEN 'bad_count'
            WHEN field_name IN ('departed_at', 'arrived_at') THEN 'bad_time'
            ELSE 'too_long' END AS reason,
       raw_value
FROM fields
WHERE parsed IS NULL

WITH texts AS (
    SELECT field_name, text, count(*) AS copies
    FROM (
        UNPIVOT ${present_values} ON COLUMNS(* EXCLUDE (file_id, line_no, received_at)) INTO NAME field_name VALUE text
    )
    GROUP BY field_name, text
), faults AS ${quarantine_arrivals}, fields AS (
    SELECT unnest(['terminal_name', 'company_name', 'subregion', 'origin_city', 'vehicle_class',
                   'departed_at', 'arrived_at', 'passengers']) AS field_name
)
SELECT field_name,
       (SELECT count(*) FROM faults WHERE faults.field_name = fields.field_name AND reason = 'missing') AS missing_rows,
       (SELECT count(*) FROM faults WHERE faults.field_name = fields.field_name AND reason != 'missing')
           AS malformed_rows,
       count(text) AS distinct_values, max(length(text))::INT AS max_length,
       first(text ORDER BY copies DESC, text) AS top_value, max(copies) AS top_rows
FROM fields LEFT JOIN texts USING (field_name)
GROUP BY field_name

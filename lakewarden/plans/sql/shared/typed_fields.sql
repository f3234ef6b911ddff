-- uses: raw_fields, layout
-- Every field with its typed value as text, or the reason why it has none.
SELECT *, CASE WHEN trimmed IS NULL OR value IS NOT NULL THEN NULL
               WHEN width IS NOT NULL THEN 'too_long'
               WHEN is_number THEN 'out_of_range'
               ELSE 'not_a_number' END AS reason
FROM (
    SELECT *, CASE
        WHEN width IS NOT NULL THEN if(length(trimmed) <= width, trimmed, NULL)
        WHEN NOT is_number THEN NULL
        WHEN column_type = 'TINYINT' THEN TRY_CAST(trimmed AS TINYINT)::VARCHAR
        WHEN column_type = 'INTEGER' THEN TRY_CAST(trimmed AS INTEGER)::VARCHAR
        WHEN abs(TRY_CAST(trimmed AS DECIMAL(18, 1))) < if(column_type = 'DECIMAL(3,1)', 100, 1000)
            THEN TRY_CAST(trimmed AS DECIMAL(18, 1))::VARCHAR END AS value
    FROM (
        SELECT file_id, line_no, field_no, column_name, column_type, width, raw,
               nullif(trim(raw, ' '), '') AS trimmed,
               regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                   AND (column_type LIKE 'DECIMAL%' OR raw NOT LIKE '%.%') AS is_number
        FROM raw_fields f
        JOIN layout l ON l.record_type = f.record_type AND l.ordinal = f.field_no - 1))

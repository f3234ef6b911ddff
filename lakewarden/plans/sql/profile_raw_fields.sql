-- uses: raw_fields, layout
SELECT f.record_type, field_no::INTEGER AS field_no,
       CASE column_name
           WHEN 'file_campus_registered_code' THEN 'campus_code'
           WHEN 'file_year_registered' THEN 'file_year'
           WHEN 'file_term_registered_code' THEN 'term_code'
           WHEN 'part_time_code' THEN 'part_time_code_student'
           ELSE coalesce(column_name, 'record_type_code') END AS field_name,
       count(*) FILTER (raw IS NULL) AS null_count,
       count(*) FILTER (trim(raw, ' ') = '') AS blank_count,
       count(*) FILTER (trim(raw, ' ') <> '') AS filled_count,
       count(DISTINCT nullif(trim(raw, ' '), '')) AS distinct_count,
       max(length(nullif(trim(raw, ' '), '')))::INTEGER AS max_length
FROM raw_fields f
LEFT JOIN layout l ON l.record_type = f.record_type AND l.ordinal = f.field_no - 1
WHERE file_id IN (SELECT file_id FROM deliveries WHERE recency = 1)
GROUP BY ALL

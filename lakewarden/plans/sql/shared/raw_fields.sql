-- uses: deliveries
-- Every raw field of every delivered line; missing fields and the null marker are null.
SELECT file_id, line_no, record_type, field_no, nullif(raw, '\N') AS raw
FROM (
    SELECT file_id, line_no, record_type,
           unnest(fields) AS raw, generate_subscripts(fields, 1) AS field_no
    FROM (
        SELECT *, list_resize(string_split(line, '|'), if(record_type = '3WK', 135, 136)) AS fields
        FROM landing_lines JOIN deliveries USING (file_id)))

-- uses: typed_lines
WITH last_lines AS (
    SELECT file_id, student, max(line_no) AS line_no
    FROM typed_lines WHERE student <> '0000000000' GROUP BY ALL),
corrected AS (
    SELECT * FROM deliveries WHERE recency <= 2
    QUALIFY count(*) OVER (
        PARTITION BY year_registered, term_registered_code, record_type, campus_registered_code
    ) = 2),
cells AS (
    SELECT year_registered, term_registered_code, record_type, campus_registered_code, student,
           field_no, column_name, min(recency) AS newest, max(recency) AS oldest,
           max(value) FILTER (recency = 1) IS DISTINCT FROM max(value) FILTER (recency = 2)
               AS differs
    FROM last_lines JOIN corrected USING (file_id) JOIN typed_fields USING (file_id, line_no)
    GROUP BY ALL)
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       student AS identification_number,
       CASE WHEN oldest = 1 THEN 'added' WHEN newest = 2 THEN 'removed' ELSE 'changed' END
           AS difference,
       string_agg(column_name, ',' ORDER BY field_no) FILTER (newest < oldest) AS changed_columns
FROM cells
WHERE differs
GROUP BY ALL

-- uses: typed_lines
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       count(*) AS deliveries,
       count(*) FILTER (fails) AS failed,
       arg_min(file_name, recency) FILTER (NOT fails) AS loaded_file,
       coalesce(arg_min(line_count, recency) FILTER (NOT fails), 0) AS loaded_rows,
       bool_or(recency = 1 AND NOT fails) AS up_to_date
FROM (
    SELECT *, file_id IN (SELECT file_id FROM typed_lines WHERE violations > 0) AS fails
    FROM deliveries)
GROUP BY ALL

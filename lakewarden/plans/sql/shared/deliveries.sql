-- The landed files that are deliveries, with their partition, lines and recency (1 is current).
SELECT *, row_number() OVER (
           PARTITION BY year_registered, term_registered_code, record_type, campus_registered_code
           ORDER BY arrived_at DESC, file_name DESC) AS recency
FROM (
    SELECT f.*,
           split_part(file_name, '_', 3) AS year_registered,
           split_part(file_name, '_', 4) AS term_registered_code,
           upper(split_part(file_name, '_', 2)) AS record_type,
           split_part(file_name, '_', 5) AS campus_registered_code,
           (SELECT count(*) FROM landing_lines l WHERE l.file_id = f.file_id) AS line_count
    FROM landing_files f
    WHERE regexp_full_match(file_name, 'reg_(3wk|eot)_[0-9]{4}_[0-9]_[0-9]{2}_v[0-9]+\.txt'))

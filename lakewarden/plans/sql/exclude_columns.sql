-- uses: layout
SELECT column_name, (row_number() OVER (ORDER BY l.ordinal))::INTEGER AS ordinal, filled_rows
FROM (SELECT count(COLUMNS(*)) FROM reg_eot) UNPIVOT (filled_rows FOR column_name IN (*))
JOIN layout l USING (column_name)
WHERE record_type = 'EOT' AND NOT list_contains((
    SELECT excluded_columns FROM cell_filters
    WHERE db_name = 'enroll_prod' AND table_name = 'reg_eot' AND filter_name = 'deidentified'
), column_name)

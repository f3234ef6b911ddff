-- The columns of both typed tables in order, with the declared width of each text column.
SELECT record_type, column_name, column_type, ordinal,
       column_name IN ('year_registered', 'term_registered_code', 'record_type',
                       'campus_registered_code') AS is_partition_key,
       CASE WHEN column_type <> 'VARCHAR' THEN NULL
            WHEN column_name = 'sexual_orientation_please_specify' THEN 250
            WHEN column_name = 'name' THEN 35
            WHEN column_name = 'identification_number' THEN 10
            WHEN column_name = 'social_security_number' THEN 9
            WHEN column_name IN ('date_of_birth', 'special_program_code') THEN 6
            WHEN regexp_matches(column_name, '^(home_location|citizenship_country|major)_code')
                THEN 3
            WHEN regexp_matches(column_name,
                    '^(file_campus_registered|citizenship_status|college|degree_program)_code')
                OR column_name IN ('gender_identification', 'sexual_orientation') THEN 2
            ELSE 1 END AS width
FROM (
    SELECT '3WK' AS record_type, *, row_number() OVER () AS ordinal FROM (DESCRIBE reg_3wk)
    UNION ALL
    SELECT 'EOT', *, row_number() OVER () FROM (DESCRIBE reg_eot))

-- uses: registrations
WITH students AS (
    SELECT year_registered, term_registered_code, record_type, campus_registered_code, student,
           count(*) AS copies, count(DISTINCT r) AS versions
    FROM registrations r WHERE student IS NOT NULL GROUP BY ALL)
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       count(*) AS row_count,
       count(*) FILTER (file_campus_registered_code <> campus_registered_code) AS wrong_campus,
       count(*) FILTER (file_term_registered_code <> term_registered_code) AS wrong_term,
       count(*) FILTER (file_year_registered <> right(year_registered, 2)::INTEGER) AS wrong_year,
       count(*) FILTER (student IS NULL) AS unidentified,
       count(DISTINCT student) FILTER (copies > 1) AS repeated_students,
       count(DISTINCT student) FILTER (versions > 1) AS conflicting_students
FROM registrations NATURAL LEFT JOIN students
GROUP BY ALL

SELECT identification_number,
       min(term) OVER student AS first_term, term AS last_term,
       count(DISTINCT term) OVER student AS terms_enrolled,
       campus_registered_code, student_level_code, major_code, units_completed_ttd
FROM (SELECT *, year_registered || '-' || term_registered_code AS term FROM reg_eot)
WHERE identification_number <> '0000000000'
WINDOW student AS (PARTITION BY identification_number)
QUALIFY row_number() OVER (
    PARTITION BY identification_number
    ORDER BY term DESC, units_completed_ttd DESC NULLS LAST, campus_registered_code,
             student_level_code NULLS LAST, major_code NULLS LAST) = 1

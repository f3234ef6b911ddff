WITH terms AS (
    SELECT identification_number AS student, campus_registered_code AS campus,
           year_registered || '-' || term_registered_code AS term
    FROM reg_3wk WHERE identification_number <> '0000000000'),
entries AS (
    SELECT student, term AS cohort_term, campus AS cohort_campus FROM terms
    QUALIFY row_number() OVER (PARTITION BY student ORDER BY term, campus) = 1),
sizes AS (SELECT cohort_term, cohort_campus, count(*) AS cohort_size FROM entries GROUP BY ALL)
SELECT cohort_term, cohort_campus, term, count(DISTINCT student) AS retained, cohort_size,
       count(DISTINCT student) / cohort_size AS retention
FROM terms NATURAL JOIN entries NATURAL JOIN sizes
GROUP BY cohort_term, cohort_campus, term, cohort_size

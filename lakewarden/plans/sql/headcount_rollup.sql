SELECT (4 - bit_count(grouping(year_registered, term_registered_code, campus_registered_code,
                               student_level_code)))::INTEGER AS depth,
       year_registered, term_registered_code, campus_registered_code, student_level_code,
       count(*) AS registrations,
       count(DISTINCT nullif(identification_number, '0000000000')) AS students,
       sum(units_attempted_graded_pnp_current_term)::DOUBLE AS units
FROM reg_3wk
GROUP BY ROLLUP (year_registered, term_registered_code, campus_registered_code, student_level_code)
HAVING count(*) > 0

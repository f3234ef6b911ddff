SELECT year_registered, campus_registered_code, major_code,
       count(*) AS registrations,
       sum(units_attempted_graded_current_term)::DOUBLE AS graded_units,
       sum(grade_points_curr_term)::DOUBLE / graded_units AS grade_average,
       (rank() OVER (PARTITION BY year_registered, campus_registered_code
                     ORDER BY count(*) DESC))::INTEGER AS size_rank
FROM reg_eot
WHERE units_attempted_graded_current_term > 0 AND grade_points_curr_term IS NOT NULL
GROUP BY year_registered, campus_registered_code, major_code

-- uses: registrations
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       identification_number, student_level_code, major_code,
       if(record_type = '3WK', units_attempted_graded_pnp_current_term,
          units_attempted_graded_current_term + units_attempted_curr_pnp)::DECIMAL(4, 1)
           AS units_attempted,
       if(record_type = '3WK', NULL, reg_status_prior_to_withdrawal IS NOT NULL) AS withdrew
FROM registrations

WITH started AS (
    SELECT year_registered, term_registered_code, campus_registered_code, identification_number,
           true AS began, max(units_attempted_graded_pnp_current_term) AS first_load
    FROM reg_3wk WHERE identification_number <> '0000000000' GROUP BY ALL),
ended AS (
    SELECT year_registered, term_registered_code, campus_registered_code, identification_number,
           count(reg_status_prior_to_withdrawal) > 0 AS quit,
           max(units_attempted_graded_current_term + units_attempted_curr_pnp) AS last_load
    FROM reg_eot WHERE identification_number <> '0000000000' GROUP BY ALL)
SELECT year_registered, term_registered_code, campus_registered_code,
       count(*) FILTER (began AND NOT quit) AS completed,
       count(*) FILTER (began AND quit) AS withdrew,
       count(*) FILTER (quit IS NULL) AS third_week_only,
       count(*) FILTER (began IS NULL) AS end_of_term_only,
       (sum(last_load - first_load) FILTER (NOT quit))::DOUBLE AS units_change
FROM started NATURAL FULL JOIN ended
GROUP BY ALL

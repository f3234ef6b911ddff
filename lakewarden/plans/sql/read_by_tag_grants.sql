-- uses: grants, layout
WITH tags AS (
    SELECT l.column_name, tag_key, arg_min(tag_value, (a.column_name IS NULL)::INTEGER) AS tag_value
    FROM layout l JOIN tag_assignments a ON coalesce(a.column_name, l.column_name) = l.column_name
    WHERE record_type = 'EOT' AND db_name = 'enroll_prod' AND table_name = 'reg_eot'
    GROUP BY ALL),
readable AS (
    SELECT DISTINCT column_name
    FROM (SELECT resource, terms, unnest(terms) AS term
          FROM grants JOIN lake_roles USING (principal)
          WHERE role_name = 'enroll-prod-researcher' AND kind = 'LF_TAG_POLICY_TABLE'
            AND permission = 'SELECT')
    JOIN tags ON tag_key = term.tag_key AND list_contains(term.tag_values, tag_value)
    GROUP BY column_name, terms
    HAVING count(*) = len(terms))
SELECT if(alias(COLUMNS(*)) IN (SELECT column_name FROM readable), COLUMNS(*), NULL) AS '\0'
FROM (
    SELECT identification_number, name, date_of_birth, sex_code, ethnic_origin_code,
           disability_code, major_code, grade_points_curr_term, professional_school_fee_amount,
           year_registered, term_registered_code, record_type, campus_registered_code
    FROM reg_eot)
WHERE EXISTS (SELECT 1 FROM readable)

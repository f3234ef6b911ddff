-- uses: deliveries
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       f[3] AS identification_number, f[2] AS file_campus_registered_code,
       f[4] AS file_year_registered, f[5] AS file_term_registered_code,
       if(record_type = '3WK', f[35], NULL) AS part_time_code
FROM (SELECT *, [nullif(x, '\N') FOR x IN string_split(line, '|')] AS f
      FROM landing_lines JOIN deliveries USING (file_id) WHERE recency = 1)

-- uses: requests
SELECT sheet_id, script,
       count(seq) AS requests,
       count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND NOT good) AS unknown_roles,
       min(line_no) FILTER (NOT good) AS first_bad_line,
       CASE bool_and(good) WHEN true THEN 'accepted' WHEN false THEN 'rejected' ELSE 'empty' END
           AS status
FROM (SELECT DISTINCT sheet_id, script FROM sheet_lines) LEFT JOIN requests USING (sheet_id, script)
GROUP BY sheet_id, script

-- uses: registrations
WITH RECURSIVE numbers AS (
    SELECT DISTINCT student, social_security_number AS number
    FROM registrations
    WHERE student IS NOT NULL AND regexp_full_match(social_security_number, '[0-9]{9}')
      AND social_security_number <> '000000000'),
linked(student, other) AS (
    SELECT DISTINCT student, student FROM registrations WHERE student IS NOT NULL
    UNION
    SELECT l.student, b.student
    FROM linked l JOIN numbers a ON a.student = l.other JOIN numbers b ON b.number = a.number)
SELECT student AS identification_number, min(other) AS person_id, count(*) AS linked_students
FROM linked
GROUP BY student

-- Both typed tables together; student is null unless the row is of a known student.
SELECT *, nullif(identification_number, '0000000000') AS student
FROM (SELECT * FROM reg_3wk UNION ALL BY NAME SELECT * FROM reg_eot)

WITH known AS (SELECT * FROM reg_3wk WHERE identification_number <> '0000000000'),
flags AS (
    SELECT DISTINCT year_registered, campus_registered_code, identification_number,
           if(flag LIKE 'ethnic_ipeds%', 'broad', 'detail') AS scheme,
           regexp_extract(flag, '^ethnic_(ipeds_new|uc)_(.*)_reg$', 2) AS ethnic_group
    FROM known UNPIVOT (mark FOR flag IN (COLUMNS('^ethnic_.*_reg$')))
    WHERE mark = 'Y'),
counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY year_registered, campus_registered_code, identification_number, scheme) AS held
    FROM flags),
totals AS (
    SELECT year_registered, campus_registered_code, count(DISTINCT identification_number) AS total
    FROM known GROUP BY ALL)
SELECT year_registered, campus_registered_code, scheme, ethnic_group,
       count(*) AS students,
       count(*) FILTER (held = 1) AS students_alone,
       count(*) / any_value(total) AS share
FROM counted NATURAL JOIN totals
GROUP BY ALL

-- uses: definitions, grants
WITH changed AS (
    SELECT db_name, table_name, column_name, if(bool_or(is_new), 'added', 'dropped') AS difference
    FROM (
        SELECT db_name, table_name, is_new,
               unnest([lower(c.name) FOR c IN list_concat(column_defs, partition_keys)])
                   AS column_name
        FROM definitions
        SEMI JOIN (SELECT * FROM declared_tables WHERE view_sql IS NULL)
            USING (db_name, table_name))
    GROUP BY ALL
    HAVING count(DISTINCT is_new) = 1),
policies AS (
    SELECT db_name, table_name, 'tag' AS sort, NULL AS principal, [column_name] AS names
    FROM tag_assignments
    UNION ALL
    SELECT db_name, table_name, 'filter', NULL, excluded_columns FROM cell_filters
    UNION ALL
    SELECT db_name, table_name, 'grant', principal, named_columns
    FROM grants WHERE permission = 'SELECT' AND kind IN ('TABLE', 'COLUMNS'))
SELECT db_name, table_name, column_name, difference,
       count(*) FILTER (sort = 'tag' AND mentioned) AS own_tags,
       count(*) FILTER (sort = 'filter' AND mentioned) AS excluding_filters,
       count(*) FILTER (sort = 'filter' AND NOT mentioned) AS exposing_filters,
       count(DISTINCT principal) FILTER (mentioned) AS naming_principals,
       count(DISTINCT principal) FILTER (names IS NULL) AS blanket_principals
FROM (SELECT *, list_contains([lower(n) FOR n IN names], column_name) AS mentioned
      FROM changed LEFT JOIN policies USING (db_name, table_name))
GROUP BY ALL

-- uses: coverage
SELECT principal, db_name, table_name,
       count(DISTINCT column_name) AS covered_columns,
       count(DISTINCT column_name) FILTER (kind <> 'CELL_FILTER') AS unfiltered_columns,
       total_columns,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS routes
FROM coverage NATURAL JOIN (
    SELECT db_name, table_name, count(*) AS total_columns FROM catalog_columns GROUP BY ALL)
GROUP BY ALL

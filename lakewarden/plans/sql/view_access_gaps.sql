-- uses: coverage, view_reads
WITH RECURSIVE depends(db_name, view_name, name) AS (
    SELECT * FROM view_reads
    UNION
    SELECT d.db_name, d.view_name, r.name
    FROM depends d JOIN view_reads r ON r.db_name = d.db_name AND r.view_name = d.name),
bases AS (
    SELECT * FROM (SELECT db_name, view_name, name AS table_name FROM depends)
    SEMI JOIN (SELECT * FROM catalog_tables WHERE table_type = 'EXTERNAL_TABLE')
        USING (db_name, table_name)
    ANTI JOIN (SELECT * FROM declared_tables WHERE view_sql IS NOT NULL)
        USING (db_name, table_name))
SELECT principal, db_name, view_name, table_name, count(*) AS uncovered_columns,
       count(*) FILTER (tag_value = 'restricted') AS restricted_columns
FROM (SELECT DISTINCT principal, db_name, table_name AS view_name FROM coverage)
JOIN bases USING (db_name, view_name)
JOIN catalog_columns USING (db_name, table_name)
LEFT JOIN (SELECT * FROM column_tags WHERE tag_key = 'sensitivity')
    USING (db_name, table_name, column_name)
ANTI JOIN coverage USING (principal, db_name, table_name, column_name)
GROUP BY ALL

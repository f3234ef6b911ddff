-- uses: requests, tags_in_force
WITH asked AS (
    SELECT DISTINCT texts['DB'] AS db_name, texts['TABLE'] AS table_name
    FROM requests WHERE sound AND script = 'get_tags'),
targets AS (
    SELECT db_name, table_name, NULL AS column_name, table_type IS NOT NULL AS found
    FROM asked LEFT JOIN catalog_tables USING (db_name, table_name)
    UNION ALL
    SELECT db_name, table_name, column_name, true FROM asked NATURAL JOIN catalog_columns)
SELECT a.*, coalesce(string_agg(tag_key || '=' || tag_value, ';' ORDER BY tag_key),
                     if(found, '', NULL)) AS tags
FROM targets a LEFT JOIN tags_in_force t
    ON t.db_name = a.db_name AND t.table_name = a.table_name
    AND t.column_name IS NOT DISTINCT FROM a.column_name
GROUP BY a.db_name, a.table_name, a.column_name, found

-- uses: column_tags
SELECT * FROM column_tags
UNION ALL
SELECT db_name, table_name, NULL, tag_key, tag_value, false
FROM tag_assignments SEMI JOIN catalog_tables USING (db_name, table_name)
WHERE column_name IS NULL

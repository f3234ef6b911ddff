-- uses: catalog_columns
-- The tags in force on each catalog column.
SELECT db_name, table_name, c.column_name, tag_key, tag_value, a.column_name IS NULL AS inherited
FROM catalog_columns c JOIN tag_assignments a USING (db_name, table_name)
WHERE a.column_name IS NULL OR a.column_name = c.column_name
QUALIFY row_number() OVER (
    PARTITION BY db_name, table_name, c.column_name, tag_key ORDER BY inherited) = 1

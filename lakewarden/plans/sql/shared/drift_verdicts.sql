-- uses: column_differences, attribute_differences, row_format_differences, property_differences
WITH firsts AS (
    SELECT db_name, table_name, arg_min(aspect, list_position([
               'columns', 'comment', 'partition_keys', 'bucketing', 'row_format', 'file_format',
               'location', 'properties'], aspect)) AS aspect
    FROM (
        SELECT db_name, table_name, aspect FROM column_differences
        UNION ALL SELECT db_name, table_name, regexp_replace(aspect, '^(in|out)put', 'file')
                  FROM attribute_differences
        UNION ALL SELECT db_name, table_name, 'row_format' FROM row_format_differences
        UNION ALL SELECT db_name, table_name, 'properties' FROM property_differences)
    GROUP BY ALL)
SELECT DISTINCT db_name, table_name,
       CASE WHEN table_type IS NULL THEN 'create'
            WHEN table_type = 'VIRTUAL_VIEW' THEN 'replace_view'
            WHEN aspect IS NULL THEN 'unchanged'
            WHEN aspect = 'location' AND d.location IS NULL THEN 'error'
            WHEN aspect = 'file_format' AND lower(stored_as) NOT IN (
                'textfile', 'sequencefile', 'parquet', 'orc', 'avro', 'rcfile') THEN 'error'
            ELSE 'recreate' END AS action,
       aspect
FROM declared_tables d
LEFT JOIN catalog_tables USING (db_name, table_name)
LEFT JOIN firsts USING (db_name, table_name)

-- uses: grants, catalog_columns
SELECT principal, kind, resource, permission,
       CASE WHEN principal NOT IN (SELECT principal FROM lake_roles) THEN 'unknown_principal'
            WHEN db_name IS NOT NULL AND db_name NOT IN (SELECT db_name FROM catalog_tables)
                THEN 'missing_database'
            WHEN table_name IS NOT NULL AND table_type IS NULL THEN 'missing_table'
            WHEN kind = 'CELL_FILTER' AND row_expression IS NULL THEN 'missing_filter'
            WHEN NOT list_has_all(coalesce(names, []), named_columns) THEN 'missing_column'
       END AS problem
FROM grants
LEFT JOIN catalog_tables USING (db_name, table_name)
LEFT JOIN cell_filters USING (db_name, table_name, filter_name)
LEFT JOIN (SELECT db_name, table_name, list(column_name) AS names FROM catalog_columns GROUP BY ALL)
    USING (db_name, table_name)
WHERE problem IS NOT NULL

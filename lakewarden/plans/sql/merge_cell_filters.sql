-- uses: requests
SELECT db_name, table_name, filter_name, row_expression,
       coalesce(array_to_string(list_sort(list_distinct(excluded_columns)), ','), '')
           AS excluded_columns,
       seq
FROM (
    SELECT db_name, table_name, filter_name, row_expression, excluded_columns, NULL AS seq
    FROM cell_filters
    UNION ALL
    SELECT texts['DB'], texts['TABLE'], texts['FILTER'], texts['EXPRESSION'], lists['EXCLUDED'], seq
    FROM requests WHERE sound AND script IN ('create_filters', 'delete_filters'))
QUALIFY row_expression IS NOT NULL AND row_number() OVER (
    PARTITION BY db_name, table_name, filter_name ORDER BY seq DESC NULLS LAST) = 1

-- Each permission record with its kind, its label and what it points to.
SELECT principal, permissions, permissions_with_grant,
       CASE WHEN r.catalog IS NOT NULL THEN 'CATALOG'
            WHEN r.database IS NOT NULL THEN 'DATABASE'
            WHEN r."table" IS NOT NULL THEN 'TABLE'
            WHEN r.table_with_columns IS NOT NULL THEN 'COLUMNS'
            WHEN r.data_cells_filter IS NOT NULL THEN 'CELL_FILTER'
            WHEN r.data_location IS NOT NULL THEN 'DATA_LOCATION'
            WHEN r.lf_tag IS NOT NULL THEN 'LF_TAG'
            ELSE 'LF_TAG_POLICY_' || r.lf_tag_policy.resource_type END AS kind,
       coalesce(r.database.name, r."table".database_name, r.table_with_columns.database_name,
                r.data_cells_filter.database_name) AS db_name,
       coalesce(r."table".name, r.table_with_columns.name, r.data_cells_filter.table_name)
           AS table_name,
       nullif(list_sort(list_distinct(r.table_with_columns.column_names)), []) AS named_columns,
       r.data_cells_filter.name AS filter_name,
       if(kind = 'LF_TAG', [r.lf_tag], r.lf_tag_policy.expression) AS terms,
       CASE kind
           WHEN 'CATALOG' THEN r.catalog.catalog_id
           WHEN 'DATABASE' THEN db_name
           WHEN 'DATA_LOCATION' THEN r.data_location.resource_arn
           WHEN 'TABLE' THEN db_name || '.' || table_name
           WHEN 'CELL_FILTER' THEN db_name || '.' || table_name || '/' || filter_name
           WHEN 'COLUMNS' THEN db_name || '.' || table_name
               || '(' || coalesce(array_to_string(named_columns, ','), '*') || ')'
           ELSE array_to_string(list_sort(list_distinct([
               concat(t.tag_key, '=', array_to_string(list_sort(list_distinct(t.tag_values)), ','))
               FOR t IN terms])), ';') END AS resource
FROM (SELECT * RENAME (resource AS r) FROM permission_records)

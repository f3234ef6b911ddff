-- uses: grants, requests, permission_changes, column_tags
-- The catalog columns that SELECT on each granted or requested resource would cover.
WITH expressions AS (
    SELECT resource, any_value(terms) AS terms
    FROM (
        SELECT resource, terms FROM grants WHERE kind = 'LF_TAG_POLICY_TABLE'
        UNION ALL
        SELECT resource, [{tag_key: texts['KEY' || n], tag_values: lists['VALUES' || n]}
                          FOR n IN [1, 2, 3]]
        FROM permission_changes JOIN requests USING (seq) WHERE kind = 'LF_TAG_POLICY_TABLE')
    GROUP BY resource),
tagged AS (
    SELECT db_name, table_name, column_name, list([tag_key, tag_value] ORDER BY tag_key) AS tags
    FROM column_tags GROUP BY ALL),
tag_sets AS (SELECT tags, row_number() OVER (ORDER BY tags) AS tag_set FROM tagged GROUP BY tags),
satisfied AS (
    SELECT resource, tag_set
    FROM (SELECT resource, n, len(terms) AS needed, terms[n].tag_key AS tag_key,
                 unnest(list_distinct(terms[n].tag_values)) AS tag_value
          FROM (SELECT *, generate_subscripts(terms, 1) AS n FROM expressions))
    JOIN (SELECT tag_set, unnest(tags) AS tag FROM tag_sets)
        ON tag[1] = tag_key AND tag[2] = tag_value
    GROUP BY resource, tag_set, needed
    HAVING count(*) = needed)
SELECT 'LF_TAG_POLICY_TABLE' AS kind, resource, db_name, table_name, column_name
FROM satisfied JOIN tag_sets USING (tag_set) JOIN tagged USING (tags)
UNION
SELECT kind, resource, db_name, table_name, column_name
FROM grants JOIN catalog_columns USING (db_name, table_name)
WHERE kind IN ('TABLE', 'COLUMNS') AND list_contains(named_columns, column_name) IS NOT FALSE
UNION
SELECT 'CELL_FILTER', db_name || '.' || table_name || '/' || filter_name,
       db_name, table_name, column_name
FROM cell_filters JOIN catalog_columns USING (db_name, table_name)
WHERE NOT list_contains(excluded_columns, column_name)

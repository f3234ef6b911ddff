-- uses: merged_assignments
SELECT tag_key, tag_value,
       count(table_name) FILTER (column_name IS NULL) AS tagged_tables,
       count(column_name) AS tagged_columns
FROM tag_definitions LEFT JOIN merged_assignments USING (tag_key, tag_value)
GROUP BY ALL

-- uses: requests
SELECT seq, db_name, table_name
FROM (
    SELECT seq, n, texts['KEY' || n] AS tag_key, unnest(lists['VALUES' || n]) AS tag_value
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM requests WHERE sound AND script = 'search_tables'))
JOIN tag_assignments USING (tag_key, tag_value)
JOIN catalog_tables USING (db_name, table_name)
WHERE column_name IS NULL
GROUP BY ALL
HAVING count(DISTINCT n) = 3

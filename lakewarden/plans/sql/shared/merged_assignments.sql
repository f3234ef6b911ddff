-- uses: tag_definitions
WITH changes AS (
    SELECT seq, script, texts['DB'] AS db_name, texts['TABLE'] AS table_name,
           unnest(if(texts['TYPE'] = 'table', [NULL], lists['COLUMNS'])) AS column_name,
           texts['KEY'] AS tag_key, lists['VALUES'][1] AS tag_value, lists['VALUES'] AS tag_values
    FROM requests WHERE sound AND script IN ('add_tags', 'remove_tags')),
last_set AS (
    SELECT db_name, table_name, column_name, tag_key, tag_value, seq
    FROM (SELECT * FROM tag_assignments
          UNION ALL BY NAME
          SELECT * FROM changes WHERE script = 'add_tags' AND tag_value IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY db_name, table_name, column_name, tag_key ORDER BY seq DESC NULLS LAST) = 1)
SELECT * FROM last_set s SEMI JOIN tag_definitions USING (tag_key, tag_value)
WHERE NOT EXISTS (
    SELECT 1 FROM changes c
    WHERE c.script = 'remove_tags' AND c.db_name = s.db_name AND c.table_name = s.table_name
      AND c.column_name IS NOT DISTINCT FROM s.column_name AND c.tag_key = s.tag_key
      AND list_contains(c.tag_values, s.tag_value) AND (s.seq IS NULL OR c.seq > s.seq))

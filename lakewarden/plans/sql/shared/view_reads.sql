-- Each declared view with each name that it reads.
SELECT DISTINCT db_name, table_name AS view_name, unnest(regexp_extract_all(
           regexp_replace(view_sql, '--.*', '', 'g'), '%%DATABASE%%\.`?(\w+)', 1)) AS name
FROM declared_tables

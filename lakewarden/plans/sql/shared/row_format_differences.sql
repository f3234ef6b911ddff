-- uses: settings
WITH items AS (
    SELECT *, item IN ('field.delim', 'escape.delim', 'collection.delim', 'mapkey.delim',
                       'line.delim', 'serialization.null.format') AS is_delimiter
    FROM settings WHERE of_serde),
formats AS (
    SELECT db_name, table_name, n.serde AS new_serde, o.serde AS old_serde,
           if(n.row_format IN ('serde', 'delimited'), n.row_format, 'none') AS style,
           count(declared) AS declared_items,
           count(declared) FILTER (is_delimiter) AS declared_delimiters,
           count(declared) FILTER (item = 'escape.delim') AS declared_escapes,
           max(deployed) FILTER (item = 'serialization.format') AS old_format
    FROM (SELECT * FROM definitions WHERE is_new) n
    JOIN (SELECT * FROM definitions WHERE NOT is_new) o USING (db_name, table_name)
    LEFT JOIN items USING (db_name, table_name)
    GROUP BY ALL)
SELECT db_name, table_name, 'serde' AS item, NULL AS declared, old_serde AS deployed
FROM formats WHERE style = 'none' AND starts_with(old_serde, 'org.apache.') IS NOT TRUE
UNION ALL
SELECT db_name, table_name, item, NULL, deployed
FROM formats NATURAL JOIN items WHERE style = 'none' AND is_delimiter AND deployed IS NOT NULL
UNION ALL
SELECT db_name, table_name, 'serde', lower(new_serde), lower(old_serde)
FROM formats WHERE style = 'serde' AND lower(new_serde) IS DISTINCT FROM lower(old_serde)
UNION ALL
SELECT db_name, table_name, item, lower(declared), lower(deployed)
FROM formats NATURAL JOIN items
WHERE style = 'serde' AND declared_items > 0 AND lower(declared) IS DISTINCT FROM lower(deployed)
  AND (item = 'serialization.format' AND declared IS NULL AND deployed = '1') IS NOT TRUE
UNION ALL
SELECT db_name, table_name, 'serialization.format', '1', old_format
FROM formats
WHERE style = 'delimited' AND declared_delimiters = 0 AND old_format IS DISTINCT FROM '1'
UNION ALL
SELECT db_name, table_name, item, declared, deployed
FROM formats NATURAL JOIN items
WHERE style = 'delimited' AND declared_delimiters > 0 AND is_delimiter
  AND declared IS DISTINCT FROM deployed
  AND (item = 'field.delim' AND declared = '|' AND declared_escapes = 0 AND old_format = '1')
      IS NOT TRUE

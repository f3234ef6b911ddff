-- uses: definitions
WITH entries AS (
    SELECT db_name, table_name, is_new, aspect, lower(c.name) AS item, place::VARCHAR AS position,
           replace(lower(c.type), ' ', '') AS type,
           regexp_replace(lower(c.comment), ' +', ' ', 'g') AS comment
    FROM (
        SELECT db_name, table_name, is_new, 'columns' AS aspect,
               unnest(column_defs) AS c, generate_subscripts(column_defs, 1) AS place
        FROM definitions
        UNION ALL
        SELECT db_name, table_name, is_new, 'partition_keys',
               unnest(partition_keys), generate_subscripts(partition_keys, 1)
        FROM definitions)
    QUALIFY place = min(place) OVER (PARTITION BY db_name, table_name, is_new, aspect, item)),
candidates AS (
    SELECT db_name, table_name, aspect, item,
           unnest([CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'dropped'
                        ELSE 'retyped' END, 'recommented', 'moved']) AS difference,
           unnest([n.type, n.comment, n.position]) AS declared,
           unnest([o.type, o.comment, o.position]) AS deployed,
           n.type IS NOT NULL AND o.type IS NOT NULL AS on_both_sides
    FROM (SELECT * FROM entries WHERE is_new) n
    FULL JOIN (SELECT * FROM entries WHERE NOT is_new) o USING (db_name, table_name, aspect, item))
SELECT * EXCLUDE (on_both_sides)
FROM candidates
WHERE declared IS DISTINCT FROM deployed AND (on_both_sides OR difference IN ('added', 'dropped'))

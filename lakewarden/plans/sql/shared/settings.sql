-- uses: definitions
-- Each table and serde property with its declared and deployed value; the last of a key counts.
SELECT db_name, table_name, of_serde,
       if(of_serde AND lower(p.key) = 'colelction.delim', 'collection.delim', lower(p.key)) AS item,
       arg_max(p.value, place) FILTER (is_new) AS declared,
       arg_max(p.value, place) FILTER (NOT is_new) AS deployed
FROM (
    SELECT db_name, table_name, is_new, false AS of_serde,
           unnest(properties) AS p, generate_subscripts(properties, 1) AS place
    FROM definitions
    UNION ALL
    SELECT db_name, table_name, is_new, true,
           unnest(serde_properties), generate_subscripts(serde_properties, 1)
    FROM definitions)
GROUP BY ALL

-- uses: configs
-- The first entry for each table name of each configuration.
SELECT config_id, entry ->> 'table_name' AS table_name, arg_min(entry, place) AS entry
FROM (SELECT config_id, unnest(app -> '$.athena_tables[*]') AS entry,
             generate_subscripts(json_extract(app, '$.athena_tables[*]'), 1) AS place FROM configs)
WHERE json_type(entry, '$.table_name') = 'VARCHAR'
GROUP BY ALL

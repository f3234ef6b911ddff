WITH RECURSIVE settings AS (
    SELECT db_name, table_name, lower(p.key) AS item, arg_max(p.value, place) AS value
    FROM (SELECT db_name, table_name, unnest(properties) AS p,
                 generate_subscripts(properties, 1) AS place FROM catalog_tables)
    GROUP BY ALL),
projected AS (
    SELECT db_name, table_name, location, partition_keys, map(list(item), list(value)) AS s
    FROM catalog_tables JOIN settings USING (db_name, table_name)
    WHERE len(partition_keys) > 0
    GROUP BY ALL
    HAVING bool_or(item = 'projection.enabled' AND lower(value) = 'true')),
described AS (
    SELECT *, lower(s[prefix || 'type']) AS kind, string_split(s[prefix || 'range'], ',') AS ends,
           TRY_CAST(coalesce(s[prefix || 'interval'], '1') AS BIGINT) AS step,
           TRY_CAST(coalesce(s[prefix || 'digits'], '0') AS INTEGER) AS digits
    FROM (
        SELECT *, 'projection.' || lower(k.name) || '.' AS prefix
        FROM (SELECT db_name, table_name, s, unnest(partition_keys) AS k,
                     generate_subscripts(partition_keys, 1) AS place FROM projected))),
key_values AS (
    SELECT db_name, table_name, place, k.name AS name, unnest(CASE
        WHEN kind = 'enum' THEN list_distinct(string_split(nullif(s[prefix || 'values'], ''), ','))
        WHEN kind = 'integer' AND len(ends) = 2 AND step > 0 AND digits >= 0 THEN [
            lpad(n::VARCHAR, greatest(digits, length(n::VARCHAR))::INTEGER, '0')
            FOR n IN generate_series(
                TRY_CAST(ends[1] AS BIGINT), TRY_CAST(ends[2] AS BIGINT), step)]
        WHEN kind = 'date' AND len(ends) = 2 THEN [
            strftime(d, '%Y-%m-%d') FOR d IN generate_series(
                TRY_CAST(ends[1] AS DATE), TRY_CAST(ends[2] AS DATE), INTERVAL 1 DAY)]
        END) AS value
    FROM described),
built(db_name, table_name, place, partition_name, folder) AS (
    SELECT db_name, table_name, 0::BIGINT, NULL::VARCHAR, s['storage.location.template']
    FROM projected
    UNION ALL
    SELECT b.db_name, b.table_name, v.place, concat_ws('/', partition_name, name || '=' || value),
           replace(folder, '${' || name || '}', value)
    FROM built b JOIN key_values v
        ON v.db_name = b.db_name AND v.table_name = b.table_name AND v.place = b.place + 1)
SELECT db_name, table_name, partition_name,
       coalesce(folder, location || '/' || partition_name) AS folder
FROM built JOIN projected USING (db_name, table_name)
WHERE place = len(partition_keys)

-- uses: configured_tables, drift_verdicts
SELECT config_id, db_name, table_name, coalesce(action, 'missing_script') AS action, aspect,
       db_name NOT IN (SELECT db_name FROM catalog_tables) AS new_database,
       (v.action IN ('create', 'recreate') AND len(partition_keys) > 0) IS TRUE AS load_partitions
FROM configs JOIN configured_tables USING (config_id)
LEFT JOIN drift_verdicts v USING (db_name, table_name)
LEFT JOIN (SELECT DISTINCT db_name, table_name, partition_keys FROM declared_tables)
    USING (db_name, table_name)
WHERE valid
UNION ALL
SELECT config_id, NULL, NULL, 'invalid_config', NULL, NULL, NULL FROM configs WHERE NOT valid

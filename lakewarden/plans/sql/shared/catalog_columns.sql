SELECT DISTINCT db_name, table_name,
       unnest([c.name FOR c IN list_concat(column_defs, partition_keys)]) AS column_name
FROM catalog_tables

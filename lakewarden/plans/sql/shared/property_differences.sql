-- uses: settings
SELECT db_name, table_name, item, lower(declared) AS declared, lower(deployed) AS deployed
FROM settings s
WHERE NOT of_serde AND lower(s.declared) IS DISTINCT FROM lower(s.deployed)
  AND (starts_with(item, 'projection.') OR item IN (
      'classification', 'has_encrypted_data', 'orc.compress', 'parquet.compress',
      'write.compression', 'skip.header.line.count', 'storage.location.template'))

-- uses: configured_tables
SELECT config_id, table_name, db_name,
       bucket || (app ->> '$.database.location.s3_label')
           || (app ->> '$.database.location.s3_path') || '/' AS db_location,
       bucket || texts[1] || texts[2] || '/' || table_name AS table_location,
       texts[3] || '/' || texts[4] AS script_path
FROM (
    SELECT *, 'lake://' || lower(product) || '-' || env || '-' AS bucket,
           [if(json_type(entry, path) = 'VARCHAR', json_extract_string(entry, path), NULL)
            FOR path IN ['$.label', '$.location_dir', '$.sql_folder1', '$.script_name']] AS texts
    FROM configs JOIN configured_tables USING (config_id)
    WHERE valid)

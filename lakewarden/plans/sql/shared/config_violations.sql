-- Every violation of the configuration schema, from a list of its paths and their JSON types.
WITH documents AS (
    SELECT config_id, if(json_valid(app_json), app_json, NULL) AS document FROM app_configs),
checks AS (
    SELECT *, regexp_replace(path, '\.\w+$', '') AS parent, json_type(document, path) AS found,
           CASE WHEN path IN ('$.athena_tables', '$.folders') THEN 'ARRAY'
                WHEN path IN ('$', '$.database', '$.database.location') OR path LIKE '%]'
                THEN 'OBJECT' ELSE 'VARCHAR' END AS expected
    FROM (
        SELECT *, unnest(flatten([
            ['$', '$._comment', '$.database', '$.athena_tables', '$.athena_tables[0]', '$.folders',
             '$.folders[0]', '$.folders[0].folder_name', '$.folders[0].label'],
            ['$.database.' || key FOR key IN [
                'name', 'include_env_suffix', 'description', 'classification', 'owner',
                'location', 'location.s3_label', 'location.s3_path']],
            ['$.athena_tables[0].' || key FOR key IN [
                'table_name', 'description', 'script_name', 'table_folder', 'sql_folder1',
                'sql_folder2', 'temp_folder', 'label', 'location_dir']]])) AS path
        FROM documents))
SELECT config_id, '$' AS path, 'syntax' AS rule FROM documents WHERE document IS NULL
UNION ALL
SELECT config_id, path, 'type' FROM checks WHERE found <> expected
UNION ALL
SELECT config_id, path, 'required' FROM checks
WHERE found IS NULL AND json_type(document, parent) = 'OBJECT' AND path <> '$.database.location'
UNION ALL
SELECT config_id, path, 'enum' FROM checks
WHERE path = '$.database.include_env_suffix' AND found IS NOT NULL
  AND NOT (found = 'VARCHAR' AND json_extract_string(document, path) IN ('true', 'false'))
UNION ALL
SELECT config_id, path, 'minItems' FROM checks
WHERE path = '$.athena_tables' AND found = 'ARRAY' AND json_array_length(document, path) = 0

-- uses: config_violations
-- Each configuration with its parsed documents, its validity and its database.
SELECT *, config_id NOT IN (SELECT config_id FROM config_violations) AS valid,
       (app ->> '$.database.name')
           || if((app ->> '$.database.include_env_suffix') = 'true', '_' || env, '') AS db_name
FROM (
    SELECT config_id, product, env, if(json_valid(app_json), app_json, NULL)::JSON AS app,
           if(json_valid(perm_json), perm_json, NULL)::JSON AS perm
    FROM app_configs)

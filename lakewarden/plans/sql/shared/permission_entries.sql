-- uses: configs
-- Each role of each permission document with each of its tables, or with null if it has none.
SELECT config_id, regexp_replace(g ->> 'role', '\{env\}', env) AS role_name,
       t ->> 'name' AS table_name, t ->> '$.permissions[*]' AS perms,
       t ->> '$.grantable[*]' AS options
FROM (SELECT *, unnest(list_append(json_extract(g, '$.table[*]'), NULL)) AS t
      FROM (SELECT config_id, env, unnest(json_extract(perm, '$.grants[*]')) AS g FROM configs))

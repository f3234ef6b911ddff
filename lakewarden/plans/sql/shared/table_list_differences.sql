-- uses: configured_tables, permission_entries
SELECT config_id, table_name, any_value(side) AS only_in
FROM (SELECT config_id, table_name, 'deployment' AS side FROM configured_tables
      UNION SELECT config_id, table_name, 'permissions' FROM permission_entries)
WHERE table_name IS NOT NULL
GROUP BY ALL
HAVING count(*) = 1

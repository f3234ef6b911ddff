-- uses: table_list_differences
-- The table entries of the configurations whose permissions may be applied.
SELECT principal, table_name, db_name || '.' || table_name AS resource, perms, options
FROM configs JOIN permission_entries USING (config_id) LEFT JOIN lake_roles USING (role_name)
WHERE valid AND config_id NOT IN (SELECT config_id FROM table_list_differences)
QUALIFY bool_and(principal IS NOT NULL) OVER (PARTITION BY config_id)

-- uses: grants
SELECT db_name, table_name, principal, kind, resource, permission, grantable
FROM grants SEMI JOIN declared_tables USING (db_name, table_name)

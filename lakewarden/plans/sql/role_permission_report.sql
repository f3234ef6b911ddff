-- uses: grants
SELECT principal, db_name, table_name, role_name,
       string_agg(DISTINCT permission, ',' ORDER BY permission) AS permissions,
       coalesce(string_agg(DISTINCT permission, ',' ORDER BY permission) FILTER (grantable), '')
           AS grantable_permissions,
       CASE WHEN bool_or(permission = 'SELECT' AND (kind = 'TABLE' OR resource LIKE '%(*)'))
            THEN 'all' WHEN bool_or(permission = 'SELECT') THEN 'partial' ELSE 'none' END
           AS select_scope
FROM grants LEFT JOIN lake_roles USING (principal)
WHERE table_name IS NOT NULL
GROUP BY principal, db_name, table_name, role_name

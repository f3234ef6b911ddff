-- uses: grants
SELECT principal, t.db_name, t.table_name,
       arg_max(rtrim(resource, '/'), length(rtrim(resource, '/'))) AS granted_location,
       EXISTS (SELECT 1 FROM grants s
               WHERE s.principal = g.principal AND s.permission = 'SELECT'
                 AND s.db_name = t.db_name AND s.table_name = t.table_name) AS direct_select
FROM grants g
JOIN catalog_tables t ON starts_with(rtrim(location, '/') || '/', rtrim(resource, '/') || '/')
WHERE kind = 'DATA_LOCATION' AND permission = 'DATA_LOCATION_ACCESS'
GROUP BY g.principal, t.db_name, t.table_name

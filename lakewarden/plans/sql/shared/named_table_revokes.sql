-- uses: grants, named_table_entries
SELECT principal, resource, permission,
       was_grantable AND (taken OR limited) IS NOT TRUE AS grantable,
       CASE WHEN taken THEN 'removed'
            WHEN limited AND was_grantable THEN 'downgraded' ELSE 'kept' END AS outcome
FROM (
    SELECT principal, resource, permission, grantable AS was_grantable,
           bool_or(list_contains(perms, permission)) AS taken,
           bool_or(list_contains(options, permission)) AS limited
    FROM grants
    LEFT JOIN (SELECT * FROM named_table_entries
               WHERE starts_with(table_name, 'stg_') AND ends_with(table_name, '_raw'))
        USING (principal, resource)
    WHERE kind = 'TABLE'
    GROUP BY ALL)

-- uses: records
SELECT * EXCLUDE (permissions, permissions_with_grant),
       bool_or(list_contains(permissions_with_grant, permission)) AS grantable
FROM (SELECT *, unnest(permissions) AS permission FROM records)
GROUP BY ALL

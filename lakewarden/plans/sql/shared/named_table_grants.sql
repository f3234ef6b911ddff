-- uses: grants, named_table_entries
WITH given AS (
    SELECT principal, resource, permission, bool_or(list_contains(options, permission)) AS delegates
    FROM (SELECT *, unnest(perms) AS permission FROM named_table_entries) GROUP BY ALL)
SELECT principal, resource, permission, (g.grantable OR delegates) IS TRUE AS grantable,
       CASE WHEN g.grantable IS NULL THEN 'added'
            WHEN delegates AND NOT g.grantable THEN 'upgraded' ELSE 'kept' END AS outcome
FROM (SELECT * FROM grants WHERE kind = 'TABLE') g NATURAL FULL JOIN given

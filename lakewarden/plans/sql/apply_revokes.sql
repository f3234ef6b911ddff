-- uses: sheet_outcomes, named_table_revokes
WITH changed AS (
    SELECT principal, if(script = 'revoke_tags', 'LF_TAG_POLICY_TABLE', 'CELL_FILTER') AS kind,
           resource, permission, grantable, outcome
    FROM sheet_outcomes WHERE script LIKE 'revoke%'
    UNION ALL BY NAME
    SELECT *, 'TABLE' AS kind FROM named_table_revokes)
SELECT * FROM changed
UNION ALL
SELECT principal, kind, resource, permission, grantable, 'kept'
FROM grants ANTI JOIN changed USING (kind)

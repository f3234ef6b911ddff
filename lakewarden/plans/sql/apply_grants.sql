-- uses: sheet_outcomes, named_table_grants
WITH changed AS (
    SELECT principal,
           CASE script WHEN 'grant_tags' THEN 'LF_TAG_POLICY_TABLE'
                       WHEN 'grant_filters' THEN 'CELL_FILTER'
                       WHEN 'grant_location' THEN 'DATA_LOCATION' ELSE 'LF_TAG' END AS kind,
           resource, permission, grantable, outcome
    FROM sheet_outcomes WHERE script LIKE 'grant%'
    UNION ALL BY NAME
    SELECT *, 'TABLE' AS kind FROM named_table_grants)
SELECT * FROM changed
UNION ALL
SELECT principal, kind, resource, permission, grantable, 'kept'
FROM grants ANTI JOIN changed USING (kind)

-- uses: grants, permission_changes
-- For each script on its own, what its sound sheets do to the grants of its kind.
WITH effects AS (
    SELECT script, principal, resource, permission, list(effect) AS effects
    FROM permission_changes WHERE sound AND effect <> 'nothing' GROUP BY ALL),
held AS (
    SELECT principal, resource, permission, grantable AS was_grantable, unnest(CASE kind
        WHEN 'LF_TAG_POLICY_TABLE' THEN ['grant_tags', 'revoke_tags']
        WHEN 'CELL_FILTER' THEN ['grant_filters', 'revoke_filters']
        WHEN 'DATA_LOCATION' THEN ['grant_location']
        WHEN 'LF_TAG' THEN ['grant_management'] END) AS script
    FROM grants)
SELECT script, principal, resource, permission,
       CASE WHEN list_has_any(effects, ['take', 'limit']) THEN false
            ELSE (was_grantable OR list_contains(effects, 'delegate')) IS TRUE END AS grantable,
       CASE WHEN was_grantable IS NULL THEN 'added'
            WHEN list_contains(effects, 'take') THEN 'removed'
            WHEN grantable > was_grantable THEN 'upgraded'
            WHEN grantable < was_grantable THEN 'downgraded' ELSE 'kept' END AS outcome
FROM held NATURAL FULL JOIN effects
WHERE was_grantable IS NOT NULL OR script LIKE 'grant%'

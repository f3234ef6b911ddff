-- uses: grants, permission_changes
-- The grants held after all requests in order: of sound sheets (whole_sheets), or of any sheet.
WITH steps AS (
    SELECT principal, kind, resource, permission, NULL AS seq,
           if(grantable, 'delegate', 'give') AS effect, unnest([true, false]) AS whole_sheets
    FROM grants
    UNION ALL
    SELECT principal, kind, resource, permission, seq, effect,
           unnest(if(sound, [true, false], [false]))
    FROM permission_changes),
folded AS (
    SELECT whole_sheets, principal, kind, resource, permission,
           list_reduce(list(effect ORDER BY seq NULLS FIRST), lambda state, step: CASE
               WHEN step = 'take' THEN 'none'
               WHEN step = 'delegate' THEN 'grantable'
               WHEN step = 'give' AND state = 'none' THEN 'held'
               WHEN step = 'limit' AND state = 'grantable' THEN 'held'
               ELSE state END, 'none') AS state
    FROM steps GROUP BY whole_sheets, principal, kind, resource, permission)
SELECT * EXCLUDE (state), state = 'grantable' AS grantable FROM folded WHERE state <> 'none'

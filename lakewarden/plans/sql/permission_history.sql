-- uses: grants, permission_changes
-- Every grant's requests are replayed anew for each night on which one of them was submitted.
WITH steps AS (
    SELECT principal, kind, resource, permission, NULL AS seq, DATE '0001-01-01' AS submitted,
           if(grantable, 'delegate', 'give') AS effect
    FROM grants
    UNION ALL
    SELECT principal, kind, resource, permission, seq, submitted_at::DATE, effect
    FROM permission_changes JOIN sheet_lines USING (seq) WHERE sound),
snapshots AS (
    SELECT principal, kind, resource, permission, night,
           list_reduce(list(effect ORDER BY seq NULLS FIRST), lambda state, step: CASE
               WHEN step = 'take' THEN 'none'
               WHEN step = 'delegate' THEN 'grantable'
               WHEN step = 'give' AND state = 'none' THEN 'held'
               WHEN step = 'limit' AND state = 'grantable' THEN 'held'
               ELSE state END, 'none') AS state
    FROM steps
    NATURAL JOIN (SELECT DISTINCT principal, kind, resource, permission, submitted AS night
                  FROM steps)
    WHERE submitted <= night
    GROUP BY principal, kind, resource, permission, night),
changes AS (
    SELECT * FROM snapshots
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY principal, kind, resource, permission ORDER BY night))
SELECT principal, kind, resource, permission, state = 'grantable' AS grantable,
       nullif(night, DATE '0001-01-01') AS valid_from, lead(night) OVER later AS valid_to,
       CASE lead(state) OVER later WHEN 'none' THEN 'removed' WHEN 'grantable' THEN 'upgraded'
            WHEN 'held' THEN 'downgraded' END AS ended_by
FROM changes
WINDOW later AS (PARTITION BY principal, kind, resource, permission ORDER BY night)
QUALIFY state <> 'none'

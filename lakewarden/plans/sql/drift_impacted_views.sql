-- uses: drift_verdicts, view_reads
WITH RECURSIVE walks(db_name, table_name, visited) AS (
    SELECT db_name, table_name, [table_name] FROM drift_verdicts WHERE action = 'recreate'
    UNION ALL
    SELECT w.db_name, table_name, list_append(visited, view_name)
    FROM walks w JOIN view_reads r ON r.db_name = w.db_name AND r.name = visited[-1]
    WHERE NOT list_contains(visited, view_name))
SELECT db_name, table_name, visited[-1] AS view_name, min(len(visited) - 1)::INTEGER AS distance
FROM walks
WHERE len(visited) > 1
GROUP BY ALL

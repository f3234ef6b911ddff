-- uses: view_reads
WITH RECURSIVE declared_views AS (
    SELECT DISTINCT db_name, table_name AS view_name
    FROM declared_tables WHERE view_sql IS NOT NULL),
reaches(db_name, view_name, name) AS (
    SELECT * FROM view_reads
    UNION
    SELECT a.db_name, a.view_name, b.name
    FROM reaches a JOIN view_reads b ON b.db_name = a.db_name AND b.view_name = a.name),
statuses AS (
    SELECT db_name, view_name,
           CASE WHEN bool_or(on_cycle) THEN 'cycle'
                WHEN bool_or(name IS NOT NULL AND is_listed IS NULL) THEN 'broken'
                ELSE 'ready' END AS status
    FROM declared_views
    LEFT JOIN reaches USING (db_name, view_name)
    LEFT JOIN (SELECT db_name, name, true AS on_cycle FROM reaches WHERE name = view_name)
        USING (db_name, name)
    LEFT JOIN (SELECT db_name, table_name AS name, true AS is_listed FROM declared_tables
               UNION SELECT db_name, table_name, true FROM catalog_tables) USING (db_name, name)
    GROUP BY ALL),
waves(db_name, view_name, wave) AS (
    SELECT db_name, view_name, 1 FROM statuses WHERE status = 'ready'
    UNION
    SELECT r.db_name, r.view_name, wave + 1
    FROM waves w
    JOIN view_reads r ON r.db_name = w.db_name AND r.name = w.view_name
    JOIN statuses s ON s.db_name = r.db_name AND s.view_name = r.view_name AND status = 'ready')
SELECT db_name, view_name, status, max(wave) AS wave
FROM statuses LEFT JOIN waves USING (db_name, view_name)
GROUP BY ALL

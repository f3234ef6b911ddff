-- uses: coverage, replayed_grants
WITH earlier AS (
    SELECT DISTINCT principal, db_name, table_name, column_name, true AS had FROM coverage),
later AS (
    SELECT DISTINCT principal, db_name, table_name, column_name, true AS has
    FROM replayed_grants JOIN resource_columns USING (kind, resource)
    WHERE whole_sheets AND permission = 'SELECT')
SELECT principal, db_name, table_name, count(had) AS columns_before, count(has) AS columns_after,
       count(*) - count(had) AS gained, count(*) - count(has) AS lost
FROM earlier NATURAL FULL JOIN later
GROUP BY ALL
HAVING gained + lost > 0

-- uses: coverage
SELECT db_name, table_name, column_name, tag_value AS sensitivity,
       count(DISTINCT principal) AS readers,
       count(DISTINCT principal) FILTER (kind = 'LF_TAG_POLICY_TABLE') AS tag_readers,
       count(DISTINCT principal) FILTER (grantable) AS delegators
FROM catalog_columns
NATURAL LEFT JOIN (SELECT * FROM column_tags WHERE tag_key = 'sensitivity')
NATURAL LEFT JOIN coverage
WHERE coalesce(tag_value, 'restricted') = 'restricted'
GROUP BY ALL

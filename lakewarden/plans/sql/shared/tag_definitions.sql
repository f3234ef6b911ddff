-- uses: requests
SELECT DISTINCT texts['KEY'] AS tag_key, unnest(lists['VALUES']) AS tag_value, seq
FROM (
    SELECT * FROM requests WHERE sound AND script IN ('create_tags', 'delete_tags')
    QUALIFY seq = max(seq) OVER (PARTITION BY texts['KEY']))

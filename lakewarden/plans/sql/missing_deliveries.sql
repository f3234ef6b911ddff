-- uses: deliveries, registrations
WITH loaded AS (
    SELECT year_registered, term_registered_code, record_type, campus_registered_code,
           count(*) AS loaded_rows
    FROM registrations GROUP BY ALL),
delivered AS (
    SELECT year_registered, term_registered_code, record_type, campus_registered_code,
           count(*) AS files, arg_min(line_count, recency) AS lines,
           make_timestamp(epoch_us(arg_min(arrived_at, recency))) AS last_arrival
    FROM deliveries GROUP BY ALL),
seen AS (SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM delivered),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT campus_registered_code) FROM seen))
                  AS campus_registered_code
    FROM (SELECT DISTINCT year_registered, term_registered_code,
                 unnest(['3WK', 'EOT']) AS record_type FROM seen))
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       CASE WHEN lines > 0 THEN 'delivered' WHEN lines = 0 THEN 'empty'
            WHEN loaded_rows > 0 THEN 'loaded' ELSE 'missing' END AS status,
       coalesce(files, 0) AS deliveries,
       coalesce(lines, loaded_rows, 0) AS row_count,
       last_arrival
FROM expected NATURAL LEFT JOIN delivered NATURAL LEFT JOIN loaded

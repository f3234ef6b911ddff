-- uses: typed_fields
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       column_name, reason, count(*) AS violations, min(raw) AS example
FROM typed_fields JOIN deliveries USING (file_id)
WHERE recency = 1 AND reason IS NOT NULL
GROUP BY ALL

-- uses: column_differences
SELECT * FROM column_differences

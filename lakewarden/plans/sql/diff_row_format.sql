-- uses: row_format_differences
SELECT * FROM row_format_differences

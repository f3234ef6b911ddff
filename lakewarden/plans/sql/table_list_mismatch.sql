-- uses: table_list_differences
SELECT * FROM table_list_differences

-- uses: named_table_grants
SELECT * FROM named_table_grants

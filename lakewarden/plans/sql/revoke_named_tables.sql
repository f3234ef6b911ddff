-- uses: named_table_revokes
SELECT * FROM named_table_revokes

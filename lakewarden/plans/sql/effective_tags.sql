-- uses: tags_in_force
SELECT * FROM tags_in_force

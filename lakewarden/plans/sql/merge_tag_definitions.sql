-- uses: tag_definitions
SELECT * FROM tag_definitions

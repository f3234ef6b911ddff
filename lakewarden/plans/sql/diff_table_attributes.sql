-- uses: attribute_differences
SELECT * FROM attribute_differences

-- uses: property_differences
SELECT * FROM property_differences

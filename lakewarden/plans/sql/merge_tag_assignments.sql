-- uses: merged_assignments
SELECT * FROM merged_assignments

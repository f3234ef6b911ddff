-- uses: typed_fields
-- Every delivered line with its violations and the typed values that reports use.
SELECT file_id, line_no, count(reason) AS violations,
       max(value) FILTER (column_name = 'identification_number') AS student,
       (max(value) FILTER (column_name = 'units_completed_ttd'))::DECIMAL(4, 1) AS units,
       (max(value) FILTER (column_name = 'professional_school_fee_amount'))::INTEGER AS fee
FROM typed_fields
GROUP BY file_id, line_no

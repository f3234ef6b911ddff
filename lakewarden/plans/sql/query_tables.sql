-- uses: registrations
SELECT year_registered, term_registered_code, record_type, campus_registered_code,
       count(*) AS registrations,
       count(DISTINCT identification_number) AS students,
       sum(units_completed_ttd)::DOUBLE AS units,
       sum(professional_school_fee_amount)::BIGINT AS fees
FROM registrations
GROUP BY ALL

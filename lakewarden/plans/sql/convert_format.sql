SELECT unnest(['textfile', 'orc', 'parquet']) AS storage_format,
       identification_number, name, file_year_registered, units_completed_ttd,
       professional_school_fee_amount, sexual_orientation_please_specify,
       year_registered, term_registered_code, record_type, campus_registered_code
FROM reg_3wk

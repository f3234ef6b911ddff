-- uses: config_violations
SELECT * FROM config_violations

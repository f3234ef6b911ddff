-- uses: drift_verdicts
SELECT * FROM drift_verdicts

-- uses: sheet_outcomes
SELECT * EXCLUDE (script) FROM sheet_outcomes WHERE script = 'grant_filters'

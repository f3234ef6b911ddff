-- uses: requests
SELECT seq, script, role_name, principal, bound_location
FROM requests
WHERE regexp_matches(script, '^(grant|revoke)_')

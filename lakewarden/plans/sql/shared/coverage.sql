-- uses: resource_columns
SELECT principal, grantable, c.*
FROM grants JOIN resource_columns c USING (kind, resource)
WHERE permission = 'SELECT'

-- uses: replayed_grants
SELECT principal, kind, resource, permission, grantable FROM replayed_grants WHERE whole_sheets

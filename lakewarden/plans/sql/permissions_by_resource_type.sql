-- uses: grants
SELECT unnest(CASE WHEN kind IN ('COLUMNS', 'CELL_FILTER') THEN ['TABLE']
                   WHEN kind LIKE 'LF_TAG_POLICY%' THEN [kind, 'LF_TAG_POLICY']
                   ELSE [kind] END) AS resource_type,
       principal, kind, resource, permission, grantable
FROM grants

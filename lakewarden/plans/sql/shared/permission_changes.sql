-- uses: requests
-- What each good grant or revoke request does to each permission that it names.
SELECT * EXCLUDE (perms, options),
       CASE WHEN script LIKE 'revoke%' THEN if(list_contains(perms, permission), 'take', 'limit')
            WHEN NOT list_contains(perms, permission) THEN 'nothing'
            ELSE if(list_contains(options, permission), 'delegate', 'give') END AS effect
FROM (
    SELECT seq, script, sound, principal, lists['PERMS'] AS perms, lists['OPTIONS'] AS options,
           unnest(list_distinct(lists['PERMS'] || lists['OPTIONS'])) AS permission,
           CASE split_part(script, '_', 2)
               WHEN 'tags' THEN 'LF_TAG_POLICY_TABLE' WHEN 'filters' THEN 'CELL_FILTER'
               WHEN 'location' THEN 'DATA_LOCATION' ELSE 'LF_TAG' END AS kind,
           coalesce(
               bound_location, texts['DB'] || '.' || texts['TABLE'] || '/' || texts['FILTER'],
               array_to_string(list_sort(list_distinct([
                   texts['KEY' || n] || concat(
                       '=', array_to_string(list_sort(list_distinct(lists['VALUES' || n])), ','))
                   FOR n IN ['', '1', '2', '3']])), ';')) AS resource
    FROM requests WHERE good AND role_name IS NOT NULL)

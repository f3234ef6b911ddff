-- Every cell of the lines that are neither header nor comment, with the JSON that it holds.
WITH named AS (
    SELECT *, string_split(line, '|') AS parts, string_split(CASE
        WHEN script = 'create_tags' THEN 'KEY VALUES'
        WHEN script = 'delete_tags' THEN 'KEY'
        WHEN script IN ('add_tags', 'remove_tags') THEN 'DB TYPE TABLE KEY VALUES COLUMNS'
        WHEN script = 'get_tags' THEN 'DB TABLE'
        WHEN script = 'search_tables' THEN 'KEY1 VALUES1 KEY2 VALUES2 KEY3 VALUES3'
        WHEN script = 'create_filters' THEN 'FILTER DB TABLE EXPRESSION EXCLUDED'
        WHEN script = 'delete_filters' THEN 'FILTER DB TABLE'
        WHEN script IN ('grant_tags', 'revoke_tags')
            THEN 'ROLE KEY1 VALUES1 KEY2 VALUES2 KEY3 VALUES3 PERMS OPTIONS'
        WHEN script IN ('grant_filters', 'revoke_filters') THEN 'ROLE FILTER DB TABLE PERMS OPTIONS'
        WHEN script = 'grant_location' THEN 'ROLE LOCATION PERMS OPTIONS'
        WHEN script = 'grant_management' THEN 'ENV ROLE KEY VALUES PERMS OPTIONS'
        END, ' ') AS names
    FROM sheet_lines WHERE line_no <> 1 AND NOT starts_with(line, '#')),
cells AS (
    SELECT seq, sheet_id, script, env, line_no, names[place] AS cell_name,
           coalesce(if(place < len(names), parts[place], array_to_string(parts[place:], '|')), '')
               AS cell_text,
           regexp_matches(cell_name, 'VALUES|COLUMNS|EXCLUDED|PERMS|OPTIONS') AS is_list,
           if(json_valid(cell_text) AND NOT regexp_matches(cell_text, ',\s*\]\s*$'),
              cell_text, NULL)::JSON AS document
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM named))
SELECT *, CASE WHEN is_list THEN if(len(items) = 0, '', array_to_string(items, ','))
               WHEN cell_name <> 'EXPRESSION' THEN cell_text
               WHEN json_type(document) = 'VARCHAR' THEN document ->> '$' END AS decoded
FROM (
    SELECT *, if(json_type(document) = 'ARRAY'
                     AND list_has_all(['VARCHAR'], json_type(document, '$[*]')),
                 json_extract_string(document, '$[*]'), NULL) AS items
    FROM cells)

-- uses: sheet_cells
-- Every request with its decoded texts and lists by cell name, its principal and its soundness.
WITH lines AS (
    SELECT seq, sheet_id, script, env, line_no,
           map(list(cell_name), list(decoded)) AS texts, map(list(cell_name), list(items)) AS lists,
           list(cell_name) FILTER (CASE
               WHEN is_list OR cell_name = 'EXPRESSION' THEN decoded IS NULL
               WHEN cell_name = 'TYPE' THEN cell_text NOT IN ('table', 'columns')
               ELSE cell_text = '' END) AS bad_cells
    FROM sheet_cells GROUP BY ALL),
bound AS (
    SELECT *,
           (bad_cells IS NULL OR bad_cells = ['COLUMNS'] AND texts['TYPE'] = 'table') IS TRUE
               AS well_formed,
           if(script = 'grant_management', texts['ROLE'],
              regexp_replace(texts['ROLE'], '\{env\}', env)) AS role_name,
           regexp_replace(texts['LOCATION'], '\{env\}', env) AS bound_location
    FROM lines WHERE line_no > 1 AND (script <> 'grant_management' OR texts['ENV'] = env))
SELECT *, well_formed AND (role_name IS NULL OR principal IS NOT NULL) AS good,
       bool_and(good) OVER (PARTITION BY sheet_id) AS sound
FROM bound LEFT JOIN lake_roles USING (role_name)

-- uses: sheet_cells
SELECT seq, sheet_id, script, cell_name, cell_text, decoded FROM sheet_cells

SELECT sink_table, row_key, column_name, cell FROM current_cells

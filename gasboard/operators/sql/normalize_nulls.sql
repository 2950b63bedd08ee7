SELECT report_id, row_idx, col_pos, col_name, cell FROM {{cells_of_reports}}

SELECT * EXCLUDE (col_names, data_rows), unnest(col_names) AS col_name,
       unnest(range(len(col_names)))::INT AS col_pos
FROM parsed_reports

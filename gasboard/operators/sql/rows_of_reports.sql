SELECT * EXCLUDE (data_rows), unnest(data_rows) AS cells,
       unnest(range(len(data_rows)))::INT AS row_idx
FROM parsed_reports

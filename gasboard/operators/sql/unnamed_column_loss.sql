SELECT report_id, col_pos, endpoint_id, col_name, count(cell) AS n_lost,
       first(cell ORDER BY row_idx) FILTER (cell IS NOT NULL) AS first_lost
FROM {{labels_of_reports}}
JOIN endpoints USING (endpoint_id) JOIN sites USING (site_id)
LEFT JOIN {{cells_of_reports}} USING (report_id, col_pos, endpoint_id, col_name)
WHERE protocol = 'csv_index' AND starts_with(col_name, 'Unnamed')
GROUP BY ALL

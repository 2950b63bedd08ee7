SELECT endpoint_id, col_name, printed AS token, count(*) AS n_cells,
       count(DISTINCT report_id) AS n_reports
FROM {{cells_of_reports}}
WHERE printed IS NOT NULL AND cell IS NULL
GROUP BY ALL

WITH sightings AS (
    SELECT batch_id, col_name, min((endpoint_id, report_id, col_pos)) AS seen
    FROM {{labels_of_reports}} GROUP BY ALL
), header AS (
    SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY seen) - 1)::INT AS col_pos
    FROM sightings
), lines AS (
    SELECT batch_id, report_id, row_idx,
           row_number() OVER (PARTITION BY batch_id ORDER BY endpoint_id, report_id, row_idx) - 1
               AS line_no
    FROM {{rows_of_reports}}
)
SELECT batch_id, line_no, header.col_pos, report_id, col_name, cell
FROM lines JOIN header USING (batch_id)
LEFT JOIN {{cells_of_reports}} USING (batch_id, report_id, row_idx, col_name)

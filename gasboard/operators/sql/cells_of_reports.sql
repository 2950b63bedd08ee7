-- Every cell as printed, and as the value that is left once tokens are null.
SELECT label.*, row_idx, cells[col_pos + 1] AS printed,
       CASE WHEN cells[col_pos + 1] NOT IN {{missing_tokens}} THEN cells[col_pos + 1] END AS cell
FROM {{labels_of_reports}} AS label JOIN {{rows_of_reports}} USING (report_id)

WITH totals AS (
    SELECT batch_id, sum(len(data_rows))::BIGINT AS n_rows FROM parsed_reports GROUP BY ALL
)
SELECT batch_id, col_name, n_rows, count(cell) AS non_null
FROM (SELECT DISTINCT batch_id, col_name FROM {{labels_of_reports}})
JOIN totals USING (batch_id)
LEFT JOIN {{cells_of_reports}} USING (batch_id, col_name)
GROUP BY ALL

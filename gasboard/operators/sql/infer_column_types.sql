SELECT report_id, col_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(cell) AS n_values
FROM {{labels_of_reports}} LEFT JOIN {{value_kinds}} USING (report_id, col_name)
GROUP BY ALL

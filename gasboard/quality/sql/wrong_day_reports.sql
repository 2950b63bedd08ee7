WITH day_cells AS (
    SELECT report_id, trim(first(printed ORDER BY col_pos), ' ') AS cell
    FROM {{cells_of_reports}} JOIN label_aliases ON label_key = lower(trim(col_name, ' '))
    WHERE field_name = 'gas_day'
    GROUP BY report_id, row_idx
), stated AS (
    SELECT report_id, try_strptime(cell, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS gas_day,
           count(*) AS n_cells
    FROM day_cells
    WHERE regexp_full_match(cell, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d') AND year(gas_day) > 0
    GROUP BY ALL
)
SELECT report_id, endpoint_id, post_date,
       first(gas_day ORDER BY n_cells DESC, gas_day) AS stated_day,
       coalesce(sum(n_cells), 0)::BIGINT AS n_dated,
       coalesce(sum(n_cells) FILTER (gas_day <> post_date), 0)::BIGINT AS n_wrong,
       CASE WHEN n_dated = 0 THEN 'undated' WHEN n_wrong > 0 THEN 'wrong_day' ELSE 'ok' END
           AS verdict
FROM parsed_reports LEFT JOIN stated USING (report_id)
GROUP BY report_id, endpoint_id, post_date

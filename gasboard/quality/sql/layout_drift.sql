WITH pairs AS (
    SELECT report_id, endpoint_id, col_names, lag(report_id) OVER in_order AS previous_report_id,
           lag(col_names) OVER in_order AS old_names
    FROM parsed_reports
    WINDOW in_order AS (PARTITION BY endpoint_id ORDER BY fetched_at, report_id)
), compared AS (
    SELECT *, unnest(list_distinct(old_names || col_names)) AS col_name,
           [label FOR label IN old_names IF list_contains(col_names, label)] AS shared_old,
           [label FOR label IN col_names IF list_contains(old_names, label)] AS shared_new
    FROM pairs WHERE previous_report_id IS NOT NULL
)
SELECT report_id, col_name, endpoint_id, previous_report_id,
       CASE WHEN NOT list_contains(old_names, col_name) THEN 'added'
            WHEN NOT list_contains(col_names, col_name) THEN 'removed'
            WHEN list_position(shared_old, col_name) <> list_position(shared_new, col_name)
                 THEN 'moved' END AS change_kind,
       list_position(old_names, col_name) - 1 AS old_pos,
       list_position(col_names, col_name) - 1 AS new_pos
FROM compared
WHERE change_kind IS NOT NULL

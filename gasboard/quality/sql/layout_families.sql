WITH RECURSIVE reports AS (
    SELECT report_id, list_sort(list_distinct(
        [lower(trim(label, ' ')) FOR label IN col_names IF NOT starts_with(label, 'Unnamed')]
    )) AS layout
    FROM parsed_reports
), layouts AS (
    SELECT layout, min(report_id) AS layout_id FROM reports GROUP BY ALL
), members AS (
    SELECT layout_id, len(layout) AS n_labels, unnest(layout) AS label FROM layouts
), links AS (
    SELECT one.layout_id AS reached, other.layout_id AS further
    FROM members AS one JOIN members AS other USING (label)
    GROUP BY ALL
    HAVING count(*) >= max(greatest(one.n_labels, other.n_labels)) - 1
), reach AS (
    SELECT layout_id, layout_id AS reached FROM layouts
    UNION
    SELECT layout_id, further FROM reach JOIN links USING (reached)
)
SELECT report_id, layout_id, min(reached) AS family_id, count(*) AS n_layouts
FROM reports JOIN layouts USING (layout) JOIN reach USING (layout_id)
GROUP BY ALL

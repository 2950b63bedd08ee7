WITH sheets AS (
    SELECT sheet_id,
           greatest(max(row_idx - 7) FILTER (array_to_string(cells, '') <> ''), 0) AS kept_rows,
           last(trim(cells[2], ' ') ORDER BY row_idx)
               FILTER (lower(trim(cells[1], ' ')) = 'row count') AS stated
    FROM sheet_rows GROUP BY ALL
)
SELECT sheet_id, kept_rows,
       CASE WHEN regexp_full_match(stated, '[0-9]{1,9}') THEN stated::INT END AS stated_rows,
       CASE WHEN stated_rows IS NULL THEN 'no_count' WHEN kept_rows < stated_rows THEN 'rows_lost'
            WHEN kept_rows > stated_rows THEN 'extra_rows' ELSE 'ok' END AS verdict
FROM sheets

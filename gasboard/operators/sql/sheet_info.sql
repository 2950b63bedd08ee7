WITH grid AS {{cells_of_sheets}}, pairs AS (
    SELECT sheet_id, label.cell AS col_name, min(place) AS first_place,
           last(below.cell ORDER BY place) AS cell
    FROM (FROM grid WHERE row_idx = 0 AND cell IS NOT NULL) AS label
    LEFT JOIN (FROM grid WHERE row_idx = 1) AS below USING (sheet_id, place)
    GROUP BY ALL
)
SELECT sheet_id,
       (row_number() OVER (PARTITION BY sheet_id ORDER BY first_place) - 1)::INT AS col_pos,
       col_name, cell
FROM pairs

WITH texts AS (
    SELECT report_id, row_idx, field_name,
           nullif(trim(first(cell ORDER BY col_pos), ' '), '') AS cell
    FROM {{cells_of_reports}} JOIN label_aliases ON label_key = lower(trim(col_name, ' '))
    GROUP BY ALL
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.0+)?')
                   THEN TRY_CAST(replace(split_part(cell, '.', 1), ',', '') AS BIGINT) END AS qty
    FROM texts
), typed AS (
    SELECT report_id, row_idx,
           max(cell) FILTER (field_name = 'loc') AS loc,
           max(upper(cell)) FILTER (field_name = 'flow_ind') AS flow_ind,
           max(cell) FILTER (field_name = 'loc_name') AS loc_name,
           max(cell) FILTER (field_name = 'loc_zone') AS loc_zone,
           max(cell) FILTER (field_name = 'hub_code') AS hub_code,
           max(qty) FILTER (field_name = 'design_cap') AS design_cap,
           max(qty) FILTER (field_name = 'operating_cap') AS operating_cap,
           max(qty) FILTER (field_name = 'scheduled_qty') AS scheduled_qty,
           max(qty) FILTER (field_name = 'available_cap') AS available_cap,
           max(cell) FILTER (field_name = 'qty_reason') AS qty_reason,
           bool_or(field_name IN ('design_cap', 'operating_cap', 'scheduled_qty', 'available_cap')
                   AND cell IS NOT NULL AND qty IS NULL) AS refused
    FROM {{rows_of_reports}} LEFT JOIN numbers USING (report_id, row_idx)
    GROUP BY ALL
)
SELECT * EXCLUDE (refused),
       CASE WHEN loc IS NULL OR flow_ind IS NULL THEN 'no_key'
            WHEN refused THEN 'bad_number' END AS problem
FROM typed

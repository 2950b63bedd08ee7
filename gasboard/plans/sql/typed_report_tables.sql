WITH typed AS (
    SELECT *, CASE WHEN min(kind) OVER label = max(kind) OVER label THEN kind
                   WHEN bool_and(kind IN ('bigint', 'double')) OVER label THEN 'double'
                   ELSE 'string' END AS data_type
    FROM {{value_kinds}}
    WINDOW label AS (PARTITION BY endpoint_id, col_name)
)
SELECT report_id, row_idx, col_name, endpoint_id, data_type,
       CASE WHEN data_type = 'bigint' THEN cell::BIGINT END AS long_value,
       CASE WHEN data_type = 'double' THEN cell::DOUBLE END AS double_value,
       CASE WHEN data_type = 'boolean' THEN lower(cell) = 'true' END AS bool_value,
       CASE WHEN data_type = 'string' THEN cell END AS text_value
FROM typed

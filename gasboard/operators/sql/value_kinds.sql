-- The narrowest type of each single value.
SELECT *,
       CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                 AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 THEN 'double'
            WHEN lower(cell) IN ('true', 'false') THEN 'boolean'
            ELSE 'string' END AS kind
FROM {{cells_of_reports}}
WHERE cell IS NOT NULL

WITH filled AS (
    SELECT endpoint_id, loc, flow_ind, post_date, struct_pack(
        loc_name := last_value(nullif(lower(trim(loc_name, ' ')), '') IGNORE NULLS) OVER point,
        loc_zone := last_value(loc_zone IGNORE NULLS) OVER point,
        design_cap := last_value(design_cap IGNORE NULLS) OVER point) AS attributes
    FROM {{daily_readings}}
    WINDOW point AS (PARTITION BY endpoint_id, loc, flow_ind ORDER BY post_date)
), changes AS (
    SELECT * FROM filled
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY endpoint_id, loc, flow_ind ORDER BY post_date)
)
SELECT endpoint_id, loc, flow_ind, (row_number() OVER point)::INT AS version_no,
       post_date AS valid_from, lead(post_date) OVER point AS valid_to, attributes.*
FROM changes
WINDOW point AS (PARTITION BY endpoint_id, loc, flow_ind ORDER BY post_date)

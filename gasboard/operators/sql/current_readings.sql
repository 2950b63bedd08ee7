SELECT *, count(*) OVER versions AS n_versions
FROM {{keyed_readings}}
WINDOW versions AS (PARTITION BY endpoint_id, loc, flow_ind, post_date, cycle_no)
QUALIFY row_number() OVER (versions ORDER BY fetched_at DESC, reading_id DESC) = 1

SELECT * FROM {{keyed_readings}}
QUALIFY row_number() OVER (PARTITION BY endpoint_id, loc, flow_ind, post_date
                           ORDER BY cycle_no DESC, fetched_at DESC, reading_id DESC) = 1

SELECT endpoint_id, loc, flow_ind, post_date, cycle_no, reading_id, fetched_at,
       operating_cap, scheduled_qty, available_cap, n_versions
FROM {{current_readings}}

WITH incoming AS (
    SELECT endpoint_id, loc, flow_ind, post_date, coalesce(cycle_no, 0) AS cycle_no,
           struct_pack(fetched_at, operating_cap, scheduled_qty, available_cap) AS newer
    FROM {{harmonize_reports}} JOIN parsed_reports USING (report_id)
    WHERE problem IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint_id, loc, flow_ind, post_date, coalesce(cycle_no, 0)
        ORDER BY fetched_at DESC, report_id DESC, row_idx DESC) = 1
), target AS (
    SELECT endpoint_id, loc, flow_ind, post_date, cycle_no,
           struct_pack(fetched_at, operating_cap, scheduled_qty, available_cap) AS older
    FROM {{current_readings}}
), merged AS (
    SELECT *, CASE WHEN older IS NULL THEN 'inserted'
                   WHEN newer.fetched_at > older.fetched_at THEN 'updated'
                   ELSE 'kept' END AS merge_action
    FROM target FULL JOIN incoming USING (endpoint_id, loc, flow_ind, post_date, cycle_no)
)
SELECT endpoint_id, loc, flow_ind, post_date, cycle_no,
       unnest(CASE WHEN merge_action = 'kept' THEN older ELSE newer END), merge_action
FROM merged

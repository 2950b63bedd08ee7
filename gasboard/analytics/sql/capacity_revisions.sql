WITH fetches AS (
    SELECT * FROM {{keyed_readings}}
    QUALIFY reading_id = max(reading_id) OVER (
        PARTITION BY endpoint_id, loc, flow_ind, post_date, cycle_no, fetched_at)
), compared AS (
    SELECT endpoint_id, loc, flow_ind, post_date, cycle_no, fetched_at,
           lag(fetched_at) OVER versions AS old_fetched_at,
           operating_cap, scheduled_qty, available_cap,
           lag(operating_cap) OVER versions AS old_operating_cap,
           lag(scheduled_qty) OVER versions AS old_scheduled_qty,
           lag(available_cap) OVER versions AS old_available_cap
    FROM fetches
    WINDOW versions AS (
        PARTITION BY endpoint_id, loc, flow_ind, post_date, cycle_no ORDER BY fetched_at)
)
SELECT * FROM compared
WHERE old_fetched_at IS NOT NULL
  AND (operating_cap IS DISTINCT FROM old_operating_cap
       OR scheduled_qty IS DISTINCT FROM old_scheduled_qty
       OR available_cap IS DISTINCT FROM old_available_cap)

WITH gas_days AS (
    SELECT endpoint_id, loc, flow_ind, post_date,
           max(scheduled_qty) FILTER (cycle_no = 1) AS timely,
           max(scheduled_qty) FILTER (cycle_no = 2) AS evening,
           max(scheduled_qty) FILTER (cycle_no = 3) AS intraday_1,
           max(scheduled_qty) FILTER (cycle_no = 4) AS intraday_2,
           max(scheduled_qty) FILTER (cycle_no = 5) AS intraday_3,
           list(scheduled_qty ORDER BY cycle_no) FILTER (scheduled_qty IS NOT NULL) AS stated
    FROM {{current_readings}}
    WHERE cycle_no BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT * EXCLUDE (stated), stated[-1] - stated[1] AS net_change,
       coalesce(len([i FOR i IN range(1, len(stated)) IF stated[i] <> stated[i + 1]]), 0)::INT
           AS n_changes
FROM gas_days

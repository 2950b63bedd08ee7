WITH hubs AS (
    SELECT hub_code, post_date, if(cycle_no = 0, 1, cycle_no) AS cycle_no,
           count(DISTINCT endpoint_id) AS n_endpoints,
           (sum(scheduled_qty) FILTER (flow_ind = 'D'))::BIGINT AS delivered,
           (sum(scheduled_qty) FILTER (flow_ind = 'R'))::BIGINT AS received
    FROM {{current_readings}}
    WHERE hub_code IS NOT NULL AND scheduled_qty IS NOT NULL AND flow_ind IN ('D', 'R')
    GROUP BY ALL
    HAVING count(DISTINCT flow_ind) = 2
)
SELECT *, delivered - received AS difference,
       100 * abs(difference) > greatest(abs(delivered), abs(received)) AS mismatch
FROM hubs

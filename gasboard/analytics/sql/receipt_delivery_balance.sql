WITH line_days AS (
    SELECT line_id, post_date,
           coalesce(sum(scheduled_qty) FILTER (flow_ind = 'R'), 0)::BIGINT AS receipts,
           coalesce(sum(scheduled_qty) FILTER (flow_ind = 'D'), 0)::BIGINT AS deliveries,
           count(*) - count(scheduled_qty) AS n_unknown
    FROM {{daily_readings}} JOIN {{endpoint_lines}} USING (endpoint_id)
    WHERE flow_ind IN ('R', 'D')
    GROUP BY ALL
)
SELECT *, receipts - deliveries AS net_qty,
       (sum(receipts - deliveries) OVER (PARTITION BY line_id ORDER BY post_date))::BIGINT
           AS running_net
FROM line_days

WITH points AS (
    SELECT site_id, endpoint_id, loc, flow_ind, count(*) AS n_days,
           sum(scheduled_qty) / sum(operating_cap) AS utilization
    FROM {{daily_readings}} JOIN endpoints USING (endpoint_id)
    WHERE operating_cap > 0 AND scheduled_qty IS NOT NULL
      AND post_date > (SELECT max(post_date) - 30 FROM capacity_history)
    GROUP BY ALL
)
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id
                           ORDER BY utilization DESC, endpoint_id, loc, flow_ind))::INT AS rank_no,
       * EXCLUDE (site_id)
FROM points
QUALIFY rank_no <= 10

WITH daily AS {{daily_readings}}, calendar AS (
    SELECT endpoint_id, loc, flow_ind,
           unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE
               AS post_date
    FROM daily
    GROUP BY endpoint_id, loc, flow_ind
)
SELECT calendar.*, available_cap, (calendar.post_date - stated.post_date)::INT AS age_days,
       avg(available_cap) OVER (PARTITION BY endpoint_id, loc, flow_ind
                                ORDER BY calendar.post_date ROWS 6 PRECEDING) AS avg_7d
FROM calendar
ASOF LEFT JOIN (FROM daily WHERE available_cap IS NOT NULL) AS stated
USING (endpoint_id, loc, flow_ind, post_date)

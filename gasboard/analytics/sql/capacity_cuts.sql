SELECT endpoint_id, loc, flow_ind, post_date, operating_cap,
       max(operating_cap) OVER (
           PARTITION BY endpoint_id, loc, flow_ind ORDER BY post_date
           RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS normal_cap,
       normal_cap - operating_cap AS lost_cap, qty_reason
FROM {{daily_readings}}
QUALIFY operating_cap < normal_cap

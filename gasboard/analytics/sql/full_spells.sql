WITH daily AS (
    SELECT *, max(post_date) OVER (PARTITION BY endpoint_id, loc, flow_ind) AS last_day
    FROM {{daily_readings}}
), full_days AS (
    SELECT *, post_date - row_number() OVER (
                  PARTITION BY endpoint_id, loc, flow_ind ORDER BY post_date)::INT AS spell
    FROM daily WHERE available_cap <= 0
)
SELECT endpoint_id, loc, flow_ind, min(post_date) AS spell_start, max(post_date) AS spell_end,
       count(*)::INT AS n_days, (count(*) FILTER (operating_cap = 0))::INT AS n_shut,
       max(post_date) = last_day AS ongoing
FROM full_days
GROUP BY endpoint_id, loc, flow_ind, spell, last_day

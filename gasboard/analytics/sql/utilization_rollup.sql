SELECT CASE grouping(site_id, endpoint_id) WHEN 0 THEN 'endpoint' WHEN 1 THEN 'site'
            ELSE 'all' END AS grain,
       coalesce(endpoint_id, site_id, 0) AS grain_id,
       date_trunc('month', post_date)::DATE AS month_start, flow_ind, count(*) AS n_readings,
       sum(scheduled_qty)::BIGINT AS scheduled_total, sum(operating_cap)::BIGINT AS operating_total,
       scheduled_total / operating_total AS utilization
FROM {{daily_readings}} JOIN endpoints USING (endpoint_id)
WHERE operating_cap > 0 AND scheduled_qty IS NOT NULL
GROUP BY month_start, flow_ind, ROLLUP (site_id, endpoint_id)

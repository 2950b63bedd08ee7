WITH asked AS (
    SELECT run_id, endpoint_id, site_name, protocol,
           coalesce(post_date, make_timestamp(epoch_us(started_at))::DATE) AS post_date,
           CASE WHEN protocol IN (SELECT protocol FROM cycle_codes)
                THEN coalesce(cycle_no, 1) END AS cycle_no
    FROM scrape_runs JOIN sites USING (site_id) JOIN endpoints USING (site_id)
)
SELECT asked.*, cycle_code, cycle_label,
       CASE WHEN asked.cycle_no IS NOT NULL AND cycle_code IS NULL
            THEN 'bad_cycle' END AS error_code
FROM asked LEFT JOIN cycle_codes USING (protocol, cycle_no)

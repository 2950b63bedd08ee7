WITH probes AS (
    SELECT run_id, endpoint_id, started_at FROM scrape_runs JOIN endpoints USING (site_id)
), readings AS (
    SELECT DISTINCT reading_id, endpoint_id, post_date, coalesce(cycle_no, 0) AS cycle_no,
           fetched_at, loaded_at, available_cap
    FROM capacity_history
), known AS (
    SELECT run_id, probes.endpoint_id, post_date AS known_date, cycle_no AS known_cycle,
           fetched_at AS known_fetched_at, count(reading_id) AS n_readings,
           sum(available_cap)::BIGINT AS available_total
    FROM probes
    LEFT JOIN readings ON probes.endpoint_id = readings.endpoint_id AND loaded_at <= started_at
    GROUP BY ALL
)
SELECT * FROM known
QUALIFY row_number() OVER (PARTITION BY run_id, endpoint_id
                           ORDER BY known_date DESC, known_cycle DESC, known_fetched_at DESC) = 1

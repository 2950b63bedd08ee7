WITH reports AS (
    SELECT endpoint_id, post_date, coalesce(cycle_no, 0) AS cycle_no, fetched_at,
           count(DISTINCT reading_id) AS n_rows
    FROM capacity_history GROUP BY ALL
)
SELECT *, median(n_rows::DOUBLE) OVER recent AS usual_rows
FROM reports
WINDOW recent AS (PARTITION BY endpoint_id ORDER BY fetched_at, post_date, cycle_no
                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND n_rows < usual_rows / 2

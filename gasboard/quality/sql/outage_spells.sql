WITH calls AS (
    SELECT *, count(*) FILTER (error_code IS NULL) OVER in_order AS spell,
           lead(fetched_at) OVER in_order AS next_at
    FROM {{judged_replies}}
    WINDOW in_order AS (PARTITION BY endpoint_id ORDER BY fetched_at, reply_id)
)
SELECT first(reply_id ORDER BY fetched_at, reply_id) AS first_reply_id, endpoint_id,
       min(fetched_at) AS failed_from, max(fetched_at) AS failed_until, count(*) AS n_failed,
       count(DISTINCT run_id) AS n_runs, last(next_at ORDER BY fetched_at, reply_id) AS recovered_at
FROM calls
WHERE error_code IS NOT NULL
GROUP BY endpoint_id, spell
HAVING count(*) >= 2

SELECT run_id, endpoint_id, step, url, count(*) OVER attempts AS n_attempts,
       reply_id, status, error_code
FROM {{judged_replies}}
WINDOW attempts AS (PARTITION BY run_id, endpoint_id, step, url)
QUALIFY row_number() OVER (attempts ORDER BY fetched_at DESC, reply_id DESC) = 1

WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY host ORDER BY epoch_us(fetched_at)
                             RANGE 59999999 PRECEDING) AS n_recent
    FROM {{judged_replies}} JOIN endpoints USING (endpoint_id)
)
SELECT host, make_timestamp(epoch_us(fetched_at))::DATE AS call_date, count(*) AS n_calls,
       count(*) FILTER (status = 429) AS n_throttled,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS n_bytes, max(n_recent) AS peak_calls,
       first(fetched_at ORDER BY n_recent DESC, fetched_at) AS peak_at
FROM calls
GROUP BY ALL

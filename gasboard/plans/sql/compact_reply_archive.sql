WITH bodies AS (
    SELECT reply_id, sha256(body) AS body_sha256, octet_length(body)::BIGINT AS n_bytes,
           count(*) OVER (PARTITION BY body) AS n_same,
           first(reply_id) OVER (PARTITION BY body ORDER BY fetched_at, reply_id) AS first_reply_id
    FROM {{judged_replies}}
    WHERE body IS NOT NULL
)
SELECT * FROM (SELECT DISTINCT reply_id FROM replies) LEFT JOIN bodies USING (reply_id)

WITH uncovered AS (
    SELECT endpoint_id, DATE '2022-05-28' + unnest(range(91))::INT AS post_date FROM endpoints
    EXCEPT
    SELECT endpoint_id, post_date FROM capacity_history WHERE coalesce(cycle_no, 1) = 1
), stretches AS (
    SELECT *, post_date - row_number() OVER (PARTITION BY endpoint_id ORDER BY post_date)::INT
               AS stretch
    FROM uncovered
)
SELECT endpoint_id, min(post_date) AS gap_start, max(post_date) AS gap_end, count(*)::INT AS n_days
FROM stretches
GROUP BY endpoint_id, stretch

WITH RECURSIVE named AS (
    SELECT DISTINCT endpoint_id, loc, nullif(lower(trim(loc_name, ' ')), '') AS name
    FROM capacity_history WHERE loc IS NOT NULL
), links AS (
    SELECT DISTINCT endpoint_id, one.loc AS reached, other.loc AS further
    FROM named AS one JOIN named AS other USING (endpoint_id, name)
), reach AS (
    SELECT endpoint_id, loc, loc AS reached FROM named
    UNION
    SELECT endpoint_id, loc, further FROM reach JOIN links USING (endpoint_id, reached)
), lifetimes AS (
    SELECT endpoint_id, loc AS reached, min(post_date) AS first_day, max(post_date) AS last_day
    FROM capacity_history GROUP BY ALL
)
SELECT endpoint_id, loc, min(reached) AS meter_loc, count(*) AS n_codes,
       min(first_day) AS first_day, max(last_day) AS last_day
FROM reach JOIN lifetimes USING (endpoint_id, reached)
GROUP BY ALL

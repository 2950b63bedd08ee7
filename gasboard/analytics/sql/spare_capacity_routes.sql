WITH RECURSIVE lines AS {{endpoint_lines}}, origin AS (
    SELECT line_id FROM capacity_history JOIN lines USING (endpoint_id)
    GROUP BY line_id ORDER BY count(DISTINCT reading_id) DESC, line_id LIMIT 1
), points AS (
    SELECT * FROM {{daily_readings}} JOIN lines USING (endpoint_id)
    WHERE available_cap IS NOT NULL
      AND post_date > (SELECT max(post_date) - 7 FROM capacity_history)
    QUALIFY post_date = max(post_date) OVER (PARTITION BY endpoint_id, loc, flow_ind)
), hops AS (
    SELECT giver.line_id, taker.line_id AS target,
           least(giver.available_cap, taker.available_cap) AS capacity
    FROM points AS giver JOIN points AS taker USING (hub_code)
    WHERE giver.flow_ind = 'D' AND taker.flow_ind = 'R' AND giver.line_id <> taker.line_id
      AND giver.available_cap > 0 AND taker.available_cap > 0
), widths AS (
    SELECT line_id, NULL::BIGINT AS width FROM origin
    UNION
    SELECT target, least(width, capacity) FROM widths JOIN hops USING (line_id)
), lengths AS (
    SELECT line_id, 0 AS n_hops FROM origin
    UNION
    SELECT target, n_hops + 1 FROM lengths JOIN hops USING (line_id)
    WHERE n_hops < (SELECT count(*) FROM lines)
)
SELECT line_id, (FROM origin) AS origin_id, spare_cap, min_hops
FROM (SELECT line_id, max(width) AS spare_cap FROM widths GROUP BY ALL)
JOIN (SELECT line_id, min(n_hops) AS min_hops FROM lengths GROUP BY ALL) USING (line_id)
WHERE min_hops > 0

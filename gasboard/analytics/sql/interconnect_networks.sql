WITH RECURSIVE lines AS {{endpoint_lines}}, hubs AS (
    SELECT DISTINCT line_id, hub_code FROM capacity_history JOIN lines USING (endpoint_id)
), links AS (
    SELECT DISTINCT one.line_id AS reached, other.line_id AS further
    FROM hubs AS one JOIN hubs AS other USING (hub_code)
    WHERE one.line_id <> other.line_id
), reach AS (
    SELECT line_id, line_id AS reached FROM lines
    UNION
    SELECT line_id, further FROM reach JOIN links USING (reached)
)
SELECT line_id, min(reached) AS network_id, count(*) AS n_lines,
       (SELECT count(*) FROM links WHERE links.reached = line_id) AS n_neighbours
FROM reach
GROUP BY line_id

WITH readings AS (
    SELECT *, operating_cap::HUGEINT - scheduled_qty AS balance,
           count(*) OVER (PARTITION BY endpoint_id, post_date, coalesce(cycle_no, 0), fetched_at,
                                       loc, flow_ind) AS n_listed
    FROM (SELECT DISTINCT * FROM capacity_history)
), checked AS (
    SELECT reading_id, unnest([
        if(loc IS NULL OR flow_ind IS NULL, 'no_key', NULL),
        if(balance IS NULL OR available_cap IS NULL, 'no_quantity', NULL),
        if(design_cap < 0 OR operating_cap < 0 OR scheduled_qty < 0, 'negative', NULL),
        if(operating_cap > design_cap, 'above_design', NULL),
        if(balance < 0, 'overscheduled', NULL),
        if(available_cap NOT IN (balance, greatest(balance, 0)), 'bad_balance', NULL),
        if(n_listed > 1 AND loc IS NOT NULL AND flow_ind IS NOT NULL, 'listed_twice', NULL)
    ]) AS rule_name, endpoint_id, post_date
    FROM readings
)
SELECT * FROM checked WHERE rule_name IS NOT NULL

-- Each reading that names its point, once.
SELECT DISTINCT * REPLACE (coalesce(cycle_no, 0) AS cycle_no)
FROM capacity_history
WHERE loc IS NOT NULL AND flow_ind IS NOT NULL

-- Every filled cell, with null as the value of a token.
SELECT DISTINCT sheet_id, row_idx, place,
       CASE WHEN printed NOT IN {{missing_tokens}} THEN printed END AS cell
FROM (SELECT *, unnest(cells) AS printed, unnest(range(len(cells))) AS place FROM sheet_rows)
WHERE printed <> ''

SELECT endpoint_id, min(endpoint_id) OVER (PARTITION BY site_id, endpoint_code) AS line_id
FROM endpoints

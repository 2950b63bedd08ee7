-- Each reply once, with the error of its call.
SELECT DISTINCT *,
       CASE WHEN transport_error IS NOT NULL OR status IS NULL THEN 'transport'
            WHEN status BETWEEN 400 AND 599 THEN 'http_status' END AS error_code
FROM replies

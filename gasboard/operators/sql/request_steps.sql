WITH requests AS (
    SELECT run_id, endpoint_id, sites.protocol, host,
           [replace(replace(template, '{host}', host), '{code}', endpoint_code)
            FOR template IN url_templates] AS urls,
           CASE sites.protocol WHEN 'tsv_form' THEN ['POST']
                               WHEN 'csv_session' THEN ['POST', 'GET', 'GET']
                               WHEN 'xlsx_postback' THEN ['GET', 'POST']
                               ELSE ['GET'] END AS methods
    FROM {{request_plan}} JOIN endpoints USING (endpoint_id) JOIN sites USING (site_id)
    WHERE error_code IS NULL
), calls AS (
    SELECT *, unnest(methods) AS http_method, unnest(range(len(methods)))::INT AS step
    FROM requests
)
SELECT run_id, endpoint_id, step, http_method, urls[step + 1] AS url,
       CASE WHEN protocol IN ('tsv_form', 'csv_session') THEN host END AS host_header,
       CASE WHEN protocol = 'tsv_form' THEN 'http://' || host
            WHEN protocol = 'csv_session' AND step = 0 THEN 'https://' || host
       END AS origin_header,
       CASE WHEN protocol = 'csv_session' THEN string_split(urls[1], '&')[1]
            WHEN protocol = 'xlsx_postback' AND step = 1 THEN urls[2]
       END AS referer_header
FROM calls

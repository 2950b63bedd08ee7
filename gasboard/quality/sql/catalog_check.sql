SELECT endpoint_id, site_id, protocol, CASE
    WHEN protocol IS NULL THEN 'unknown_site'
    WHEN coalesce(trim(host, ' '), '') = '' OR coalesce(trim(endpoint_code, ' '), '') = ''
        THEN 'no_address'
    WHEN len([url FOR url IN url_templates[:n_steps] IF trim(url, ' ') != '']) < n_steps
        THEN 'no_url'
    WHEN n_steps > 1 AND protocol NOT IN (SELECT protocol FROM cycle_codes) THEN 'no_cycles'
    WHEN protocol = 'csv_index' AND NOT contains(url_templates[2], '{seq}') THEN 'no_seq_slot'
    WHEN protocol != 'xlsx_postback' THEN NULL
    WHEN contains(date_state, '{date}') IS NOT TRUE THEN 'no_date_state'
    WHEN contains(cycle_state, '{cycle}') IS NOT TRUE THEN 'no_cycle_state'
    WHEN direction IN ('rbDelivery', 'rbReceipt') IS NOT TRUE THEN 'bad_direction'
END AS problem
FROM endpoints LEFT JOIN (
    SELECT *, CASE protocol
        WHEN 'csv_session' THEN 3 WHEN 'csv_index' THEN 2 WHEN 'xlsx_postback' THEN 2 ELSE 1
    END AS n_steps
    FROM sites) USING (site_id)

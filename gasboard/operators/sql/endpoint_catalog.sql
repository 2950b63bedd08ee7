SELECT endpoint_id, site_name, protocol,
       (row_number() OVER (PARTITION BY site_id ORDER BY endpoint_id) - 1)::INT AS endpoint_pos,
       endpoint_code, host, direction,
       CASE WHEN protocol = 'tsv_form' THEN 'tsv'
            WHEN protocol IN ('csv_session', 'csv_index') THEN 'csv'
            WHEN protocol = 'xlsx_postback' THEN 'xlsx'
            ELSE 'custom' END AS body_format,
       len(url_templates)::INT AS n_steps,
       protocol IN (SELECT protocol FROM cycle_codes) AS takes_cycle
FROM endpoints JOIN sites USING (site_id)

WITH requests AS (
    SELECT *, strftime(post_date, '%m/%d/%Y') AS gas_day
    FROM {{request_plan}}
    WHERE error_code IS NULL
), fields AS (
    SELECT run_id, endpoint_id, unnest(CASE protocol
        WHEN 'tsv_form' THEN [['qry', '1'], ['B1', 'Download'],
                              ['frmEffectiveDt', gas_day], ['FRMENDDT', gas_day]]
        WHEN 'csv_session' THEN [['MapID', '0'], ['submitflag', 'true'], ['recordCount', '550'],
                                 ['recordLimit', '52000'], ['SSDStartDate', '06/15/2011'],
                                 ['tbGasFlowBeginDate', gas_day], ['tbGasFlowEndDate', gas_day],
                                 ['cycle', cycle_code], ['locationIDs', ''], ['reportType', '']]
        END) AS field
    FROM requests
)
SELECT run_id, endpoint_id, field[1] AS field_name, field[2] AS field_value FROM fields

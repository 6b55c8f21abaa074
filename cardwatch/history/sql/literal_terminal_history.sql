SELECT
    key AS terminal_id, record[1] AS terminal_type, record[2] AS terminal_city, record[3] AS terminal_address,
    effective_from, effective_to, deleted_flg
FROM first_run_versions
WHERE entity = 'terminals'

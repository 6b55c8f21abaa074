SELECT key AS account, record[1]::TIMESTAMP AS valid_to, record[2] AS client, effective_from, effective_to, deleted_flg
FROM corrected_versions
WHERE entity = 'accounts'

SELECT key AS card_num, record[1] AS account, effective_from, effective_to, deleted_flg
FROM corrected_versions
WHERE entity = 'cards'

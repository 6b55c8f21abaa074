SELECT record[1]::DATE AS entry_dt, key AS passport_num, effective_from, effective_to, deleted_flg
FROM corrected_versions
WHERE entity = 'blacklist' AND deleted_flg = 0

SELECT
    key AS client_id, record[1] AS last_name, record[2] AS first_name, record[3] AS patronymic,
    record[4]::DATE AS date_of_birth, record[5] AS passport_num, record[6]::DATE AS passport_valid_to,
    record[7] AS phone, effective_from, effective_to, deleted_flg
FROM corrected_versions
WHERE entity = 'clients'

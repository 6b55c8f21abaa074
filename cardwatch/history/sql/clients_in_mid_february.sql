SELECT * EXCLUDE (effective_from, effective_to, deleted_flg)
FROM stored_client_hist
WHERE deleted_flg = 0 AND TIMESTAMP '2021-02-15 12:00:00' BETWEEN effective_from AND effective_to

SELECT entity, key, record, snapshot_date, max(update_dt) OVER same_key AS stamp
FROM snapshot_rows
WHERE key IS NOT NULL
WINDOW same_key AS (PARTITION BY entity, key, snapshot_date)
QUALIFY row_number() OVER (
    same_key ORDER BY record[1], record[2], record[3], record[4], record[5], record[6], record[7]
) = 1

WITH changes AS (
    SELECT *, lag(record) OVER (PARTITION BY key ORDER BY loaded_at) AS previous
    FROM daily_records
    WHERE entity = 'accounts' AND snapshot_no <> 2
    QUALIFY record IS DISTINCT FROM previous
)
SELECT
    key AS account,
    coalesce(record, previous)[1]::TIMESTAMP AS valid_to,
    coalesce(record, previous)[2] AS client,
    loaded_at::TEXT AS effective_from,
    coalesce(
        lead(loaded_at) OVER (PARTITION BY key ORDER BY loaded_at) - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31'
    )::TEXT AS effective_to,
    (record IS NULL)::INTEGER AS deleted_flg
FROM changes

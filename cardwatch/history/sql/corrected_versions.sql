WITH changes AS (
    SELECT *, lag(record) OVER (PARTITION BY entity, key ORDER BY loaded_at) AS previous
    FROM daily_records
    QUALIFY record IS DISTINCT FROM previous
)
SELECT
    entity, key,
    coalesce(record, previous) AS record,
    loaded_at::TEXT AS effective_from,
    coalesce(
        lead(loaded_at) OVER (PARTITION BY entity, key ORDER BY loaded_at) - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31'
    )::TEXT AS effective_to,
    (changes.record IS NULL)::INTEGER AS deleted_flg
FROM changes

-- Each key's first record, closed for good with a tombstone when the key is first missing.
WITH firsts AS (
    SELECT entity, key, min(loaded_at) AS opened_at, arg_min(record, loaded_at) AS record
    FROM daily_records
    WHERE record IS NOT NULL
    GROUP BY entity, key
), runs AS (
    SELECT *, (
        SELECT min(later.loaded_at)
        FROM daily_records AS later
        WHERE later.entity = firsts.entity AND later.key = firsts.key
            AND later.loaded_at > opened_at AND later.record IS NULL
    ) AS missed_at
    FROM firsts
)
SELECT
    entity, key, record,
    opened_at::TEXT AS effective_from,
    coalesce(missed_at - INTERVAL 86 SECONDS, TIMESTAMP '2999-12-31')::TEXT AS effective_to,
    0 AS deleted_flg
FROM runs
UNION ALL
SELECT entity, key, record, missed_at::TEXT, '2999-12-31 00:00:00', 1 FROM runs WHERE missed_at IS NOT NULL

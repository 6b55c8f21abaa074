WITH keys AS (
    SELECT entity, snapshot_date, key, count(*) AS n, count(DISTINCT record) AS n_records
    FROM snapshot_rows
    GROUP BY ALL
), totals AS (
    SELECT
        entity, snapshot_date,
        sum(n)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_keyless,
        count(key) AS n_keys,
        count(key) FILTER (n > 1) AS n_repeated,
        count(key) FILTER (n_records > 1) AS n_conflicting
    FROM keys
    GROUP BY ALL
), presence AS (
    SELECT
        entity,
        loaded_at::DATE AS snapshot_date,
        record IS NOT NULL AS present,
        lag(record) OVER (PARTITION BY entity, key ORDER BY loaded_at) IS NOT NULL AS was_present
    FROM daily_records
)
SELECT
    totals.*,
    count(*) FILTER (present AND NOT was_present) AS n_appeared,
    count(*) FILTER (was_present AND NOT present) AS n_vanished
FROM totals
LEFT JOIN presence USING (entity, snapshot_date)
GROUP BY ALL

WITH numbered AS (
    SELECT * FROM clean_snapshots JOIN snapshot_days USING (entity, snapshot_date)
), compared AS (
    SELECT
        today.entity, today.snapshot_date,
        today.record IS DISTINCT FROM previous.record AS changed,
        today.stamp IS DISTINCT FROM previous.stamp AS stamped
    FROM numbered AS today
    JOIN numbered AS previous
        ON previous.entity = today.entity AND previous.key = today.key AND previous.snapshot_no = today.snapshot_no - 1
)
SELECT
    entity, snapshot_date,
    count(changed) AS n_compared,
    count(*) FILTER (changed) AS n_changed,
    count(*) FILTER (changed AND NOT stamped) AS n_unstamped,
    count(*) FILTER (stamped AND NOT changed) AS n_stamp_only
FROM snapshot_days
LEFT JOIN compared USING (entity, snapshot_date)
WHERE entity IN ('clients', 'cards', 'accounts') AND snapshot_no > 1
GROUP BY ALL

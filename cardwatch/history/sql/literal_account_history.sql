-- A client's accounts are copied when the client appears, and get tombstones when the client vanishes.
WITH held AS (
    SELECT key AS account, record[1]::TIMESTAMP AS valid_to, record[2] AS client, snapshot_date
    FROM clean_snapshots
    WHERE entity = 'accounts' AND record[2] IS NOT NULL
), presence AS (
    SELECT owners.client, days.snapshot_date, count(held.account) > 0 AS present
    FROM (SELECT DISTINCT 'accounts' AS entity, client FROM held) AS owners
    JOIN snapshot_days AS days USING (entity)
    LEFT JOIN held ON held.client = owners.client AND held.snapshot_date = days.snapshot_date
    GROUP BY ALL
), turns AS (
    SELECT * FROM presence QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY client ORDER BY snapshot_date)
), runs AS (
    SELECT *,
        lead(snapshot_date::TIMESTAMP, 1) OVER in_order AS vanishes,
        lead(snapshot_date::TIMESTAMP, 3) OVER in_order AS vanishes_again
    FROM turns
    WINDOW in_order AS (PARTITION BY client ORDER BY snapshot_date)
), periods AS (
    SELECT client, snapshot_date, snapshot_date::TIMESTAMP AS opens, vanishes AS closes, 0 AS deleted_flg FROM runs
    UNION ALL
    SELECT client, snapshot_date, vanishes, vanishes_again, 1 FROM runs WHERE vanishes IS NOT NULL
)
SELECT
    account, valid_to, client,
    opens::TEXT AS effective_from,
    coalesce(closes - INTERVAL 86 SECONDS, TIMESTAMP '2999-12-31')::TEXT AS effective_to,
    deleted_flg
FROM held
JOIN periods USING (client, snapshot_date)

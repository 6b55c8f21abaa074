WITH states AS (
    SELECT card_num, [account] AS record, effective_from AS since, deleted_flg
    FROM stored_cards
    WHERE effective_from < (SELECT coalesce(min(snapshot_date), 'infinity') FROM card_snapshots)
    QUALIFY row_number() OVER (PARTITION BY card_num, effective_from ORDER BY deleted_flg, account) = 1
    UNION ALL
    SELECT key, record, snapshot_date, (record IS NULL)::INTEGER
    FROM (SELECT 'cards' AS entity, card_num AS key FROM stored_cards UNION SELECT entity, key FROM clean_snapshots)
    JOIN snapshot_days USING (entity)
    LEFT JOIN clean_snapshots USING (entity, key, snapshot_date)
    WHERE entity = 'cards'
), filled AS (
    SELECT *, last_value(record IGNORE NULLS) OVER (PARTITION BY card_num ORDER BY since) AS known FROM states
), changes AS (
    SELECT *
    FROM filled
    WHERE known IS NOT NULL
    WINDOW card AS (PARTITION BY card_num ORDER BY since)
    QUALIFY known IS DISTINCT FROM lag(known) OVER card OR deleted_flg <> lag(deleted_flg) OVER card
)
SELECT
    card_num,
    known[1] AS account,
    strftime(since, '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(coalesce(
        lead(since) OVER (PARTITION BY card_num ORDER BY since) - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31'
    ), '%Y-%m-%d %H:%M:%S') AS effective_to,
    deleted_flg
FROM changes

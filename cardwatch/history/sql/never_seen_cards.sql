SELECT key AS card_num, arg_min(record, snapshot_date)[1] AS account, min(snapshot_date) AS first_snapshot_date
FROM clean_snapshots
WHERE entity = 'cards' AND key NOT IN (SELECT card_num FROM stored_cards)
GROUP BY key

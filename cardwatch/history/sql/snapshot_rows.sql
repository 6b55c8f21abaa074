-- The raw rows of all five entities in one shape: the attributes are a list of text.
SELECT entity, nullif(key, '') AS key, [nullif(value, '') FOR value IN record] AS record, update_dt, snapshot_date
FROM (
    SELECT
        'clients' AS entity,
        client_id AS key,
        [last_name, first_name, patronymic, date_of_birth::TEXT, passport_num, passport_valid_to::TEXT, phone]
            AS record,
        update_dt,
        snapshot_date
    FROM client_snapshots
    UNION ALL
    SELECT 'cards', replace(card_num, ' ', ''), [account], update_dt, snapshot_date FROM card_snapshots
    UNION ALL
    SELECT 'accounts', account, [valid_to::TEXT, client], update_dt, snapshot_date FROM account_snapshots
    UNION ALL
    SELECT 'terminals', terminal_id, [terminal_type, terminal_city, terminal_address], NULL, snapshot_date
    FROM terminal_snapshots
    UNION ALL
    SELECT 'blacklist', passport_num, [entry_dt::TEXT], NULL, snapshot_date FROM blacklist_snapshots
)

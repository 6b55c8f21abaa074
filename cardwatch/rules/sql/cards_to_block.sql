WITH holders AS (
    SELECT
        card_num, account, client_id,
        concat_ws(' ', last_name, first_name, patronymic) AS fio,
        phone,
        list_sort(list_distinct([
            if(EXISTS (
                SELECT 1
                FROM blacklist_history AS listed
                WHERE listed.passport_num = clients.passport_num
                    AND today >= coalesce(entry_dt, listed.effective_from::TIMESTAMP)
                    AND today <= listed.effective_to::TIMESTAMP
            ), 'blacklist', NULL),
            if(valid_to < today, 'expired_account', NULL),
            if(passport_valid_to < today, 'expired_passport', NULL)
        ])) AS reasons
    FROM (SELECT *, (SELECT max(snapshot_date) FROM card_snapshots)::TIMESTAMP AS today FROM card_history) AS cards
    JOIN account_history AS accounts USING (account)
    JOIN client_history AS clients ON client_id = client
    WHERE cards.deleted_flg + accounts.deleted_flg + clients.deleted_flg = 0
        AND today::TEXT >= greatest(cards.effective_from, accounts.effective_from, clients.effective_from)
        AND today::TEXT <= least(cards.effective_to, accounts.effective_to, clients.effective_to)
)
SELECT * FROM holders WHERE len(reasons) > 0

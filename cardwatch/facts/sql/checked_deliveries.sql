-- Every raw row, with the first reason why it cannot be loaded.
SELECT *,
    CASE
        WHEN coalesce(transaction_id, '') = '' THEN 'missing_id'
        WHEN NOT coalesce(
            strftime(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = transaction_date
            AND length(transaction_date) = 19 AND transaction_date >= '0001', false
        ) THEN 'bad_date'
        WHEN NOT coalesce(regexp_full_match(amount, '-?\d{1,16}([,.]\d\d?)?'), false) THEN 'bad_amount'
        WHEN coalesce(replace(card_num, ' ', ''), '') = '' THEN 'missing_card'
    END AS reason
FROM card_transactions

SELECT
    transaction_id, transaction_date, amount,
    CASE
        WHEN NOT has_terminal THEN 'terminal'
        WHEN NOT has_card THEN 'card'
        WHEN NOT has_account THEN 'account'
        ELSE 'client'
    END AS missing_link,
    CASE missing_link
        WHEN 'terminal' THEN terminal WHEN 'card' THEN card_num WHEN 'account' THEN account ELSE client
    END AS missing_key
FROM linked_operations
WHERE NOT has_terminal OR client_id IS NULL

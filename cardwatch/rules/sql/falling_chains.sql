-- Grown backwards from each success, one reject at a time.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY transaction_date, transaction_id) AS place
    FROM operations
), chains AS (
    SELECT transaction_id, card_num, amount, transaction_date, 0::BIGINT AS n_rejects, place,
        transaction_id AS first_transaction_id, amount AS first_amount, transaction_date AS first_date
    FROM numbered
    WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT chains.transaction_id, chains.card_num, chains.amount, chains.transaction_date, n_rejects + 1, earlier.place,
        earlier.transaction_id, earlier.amount, earlier.transaction_date
    FROM chains
    JOIN numbered AS earlier ON earlier.card_num = chains.card_num AND earlier.place = chains.place - 1
    WHERE earlier.oper_result = 'REJECT' AND earlier.amount > first_amount
)
SELECT
    transaction_id, card_num, amount, n_rejects, first_transaction_id, first_amount,
    epoch(transaction_date - first_date)::BIGINT AS span_seconds
FROM chains
WHERE n_rejects >= 2
QUALIFY n_rejects = max(n_rejects) OVER (PARTITION BY transaction_id)

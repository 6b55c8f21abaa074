SELECT
    transaction_id, card_num, terminal, transaction_date, amount, oper_type,
    lag(transaction_date) OVER alike AS previous_transaction_date,
    lag(transaction_id) OVER alike AS previous_transaction_id
FROM operations
WHERE oper_result = 'SUCCESS' AND oper_type IN ('PAYMENT', 'WITHDRAW') AND amount > 0 AND terminal IS NOT NULL
WINDOW alike AS (
    PARTITION BY card_num, terminal, amount, oper_type, business_date ORDER BY transaction_date, transaction_id
)
QUALIFY previous_transaction_id IS NOT NULL

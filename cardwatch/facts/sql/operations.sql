-- The first valid delivery of each transaction.
SELECT *
FROM valid_deliveries
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY file_date, transaction_date, amount, card_num, oper_type, oper_result, terminal, amount_text
) = 1

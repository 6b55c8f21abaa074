-- The last valid delivery of each transaction.
SELECT
    * EXCLUDE (amount_text, file_date),
    min(file_date) OVER same_id AS first_file_date,
    max(file_date) OVER same_id AS last_file_date,
    count(DISTINCT file_date) OVER same_id AS n_deliveries
FROM valid_deliveries
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    same_id ORDER BY file_date DESC, transaction_date, amount, card_num, oper_type, oper_result, terminal
) = 1

SELECT
    transaction_id,
    transaction_date::TIMESTAMP AS transaction_date,
    replace(amount, ',', '.')::DECIMAL(18, 2) AS amount,
    replace(card_num, ' ', '') AS card_num,
    nullif(oper_type, '') AS oper_type,
    nullif(oper_result, '') AS oper_result,
    nullif(terminal, '') AS terminal,
    replace(amount, ',', '.') AS amount_text,
    transaction_date::TIMESTAMP::DATE AS business_date,
    file_date
FROM checked_deliveries
WHERE reason IS NULL

SELECT
    row_number() OVER (ORDER BY transaction_date, transaction_id) AS seq_no,
    * EXCLUDE (amount_text, business_date, file_date)
FROM operations

WITH compared AS (
    SELECT transaction_id, loaded.file_date AS loaded_on, sent.file_date, file_name, [field FOR field IN [
        if(sent.transaction_date::TIMESTAMP <> loaded.transaction_date, 'transaction_date', NULL),
        if(replace(sent.amount, ',', '.')::DECIMAL(18, 2) <> loaded.amount, 'amount', NULL),
        if(replace(sent.card_num, ' ', '') <> loaded.card_num, 'card_num', NULL),
        if(nullif(sent.oper_type, '') IS DISTINCT FROM loaded.oper_type, 'oper_type', NULL),
        if(nullif(sent.oper_result, '') IS DISTINCT FROM loaded.oper_result, 'oper_result', NULL),
        if(nullif(sent.terminal, '') IS DISTINCT FROM loaded.terminal, 'terminal', NULL)
    ] IF field IS NOT NULL] AS differing
    FROM (SELECT * FROM checked_deliveries WHERE reason IS NULL) AS sent
    JOIN operations AS loaded USING (transaction_id)
)
SELECT *, count(*) AS n_rows FROM compared WHERE len(differing) > 0 GROUP BY ALL

SELECT * FROM (
    SELECT
        client_id, business_date, transaction_id, card_num, terminal, transaction_date, amount,
        count(*) OVER so_far AS n_withdrawals,
        CAST(sum(amount) OVER so_far AS decimal(28,2)) AS withdrawn
    FROM full_mart
    WHERE oper_result = 'SUCCESS' AND oper_type = 'WITHDRAW' AND amount > 0
    WINDOW so_far AS (PARTITION BY client_id, business_date ORDER BY transaction_date, transaction_id)
)
WHERE withdrawn > 20000
QUALIFY row_number() OVER (PARTITION BY client_id, business_date ORDER BY n_withdrawals) = 1

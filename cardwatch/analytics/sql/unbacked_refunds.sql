SELECT
    transaction_id, card_num, terminal, transaction_date, amount,
    CAST(sum(if(oper_type = 'PAYMENT', amount, 0)) OVER so_far AS decimal(28,2)) AS paid,
    CAST(sum(if(oper_type = 'REFUND', abs(amount), 0)) OVER so_far AS decimal(28,2)) AS refunded,
    CAST(least(abs(amount), refunded - paid) AS decimal(28,2)) AS unbacked
FROM operations
WHERE oper_result = 'SUCCESS' AND terminal IS NOT NULL
WINDOW so_far AS (PARTITION BY card_num, terminal ORDER BY transaction_date, transaction_id)
QUALIFY oper_type = 'REFUND' AND unbacked > 0

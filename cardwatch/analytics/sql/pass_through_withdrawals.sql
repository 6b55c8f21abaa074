WITH cash AS (
    SELECT * FROM operations WHERE oper_result = 'SUCCESS' AND oper_type IN ('DEPOSIT', 'WITHDRAW') AND amount > 0
)
SELECT
    own.transaction_id, own.card_num, own.terminal, own.transaction_date, own.amount,
    CAST(sum(other.amount) FILTER (other.oper_type = 'DEPOSIT') AS decimal(28,2)) AS deposited,
    CAST(sum(other.amount) FILTER (other.oper_type = 'WITHDRAW') AS decimal(28,2)) AS withdrawn
FROM cash AS own
JOIN cash AS other ON other.card_num = own.card_num
    AND other.transaction_date BETWEEN own.transaction_date - INTERVAL 24 HOUR AND own.transaction_date
WHERE own.oper_type = 'WITHDRAW'
GROUP BY ALL
HAVING withdrawn BETWEEN 0.8 * deposited AND deposited

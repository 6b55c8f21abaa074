SELECT
    transaction_id, card_num, transaction_date, amount, oper_result,
    lag(amount, 1) OVER card AS lag_1,
    lag(amount, 2) OVER card AS lag_2,
    lag(amount, 3) OVER card AS lag_3,
    lag(oper_result, 1) OVER card AS oper_1,
    lag(oper_result, 2) OVER card AS oper_2,
    lag(oper_result, 3) OVER card AS oper_3
FROM operations
WINDOW card AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)

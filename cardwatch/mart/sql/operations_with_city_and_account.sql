SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, terminal_city, account
FROM linked_operations
WHERE has_terminal AND has_card

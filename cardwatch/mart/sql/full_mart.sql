SELECT
    transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, terminal_city,
    account, valid_to, client, client_id, last_name, first_name, patronymic, passport_num, phone, business_date
FROM mart_rows

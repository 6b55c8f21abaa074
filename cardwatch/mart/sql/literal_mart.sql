SELECT
    transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, terminal_city,
    account, valid_to, client, client_id, last_name, first_name, patronymic, passport_num, phone,
    amount_text, file_date
FROM operations
JOIN literal_terminal_history AS terminals ON terminal_id = terminal
JOIN literal_card_history AS cards USING (card_num)
JOIN literal_account_history AS accounts USING (account)
JOIN literal_client_history AS clients ON client_id = client
WHERE file_date >= greatest(
    terminals.effective_from, cards.effective_from, accounts.effective_from, clients.effective_from
)::TIMESTAMP

SELECT * REPLACE (replace(card_num, ' ', '') AS card_num, nullif(account, '') AS account)
FROM stored_card_hist
WHERE replace(card_num, ' ', '') <> ''

SELECT
    transaction_id, card_num, event_dt, terminal_city, other_transaction_id, other_city,
    epoch(event_dt - other_dt) / 60 AS minutes_between
FROM city_pairs
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY other_dt DESC, other_transaction_id DESC) = 1

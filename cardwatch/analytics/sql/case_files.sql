SELECT
    client_id,
    last(fio ORDER BY event_dt, transaction_id) AS fio,
    last(phone ORDER BY event_dt, transaction_id) AS phone,
    count(*) FILTER ('Pass in blacklist' IN event_types) AS n_blacklist,
    count(*) FILTER ('Операции при недействующем договоре' IN event_types) AS n_expired_account,
    count(*) FILTER ('Операции в разных городах' IN event_types) AS n_city_change,
    count(*) FILTER ('Попытка подбора суммы' IN event_types) AS n_amount_probe,
    count(DISTINCT card_num) AS n_cards,
    coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS flagged_amount,
    min(event_dt) AS first_event_dt,
    max(event_dt) AS last_event_dt,
    list_sort(list_distinct(list(terminal_city))) AS cities
FROM flagged_operations
GROUP BY client_id

SELECT
    file_date, transaction_id,
    transaction_date AS event_dt,
    concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
    phone, passport_num
FROM literal_probe_candidates
WINDOW card AS (PARTITION BY file_date, card_num ORDER BY transaction_id ROWS 3 PRECEDING)
QUALIFY list(oper_result) OVER card = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
    AND list(amount_text) OVER card = list_reverse_sort(list_distinct(list(amount_text) OVER card))

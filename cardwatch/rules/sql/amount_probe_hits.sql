SELECT transaction_id, event_dt, fio, phone, passport_num
FROM mart_rows
WINDOW card AS (PARTITION BY card_num ORDER BY event_dt, transaction_id ROWS 3 PRECEDING)
QUALIFY list(oper_result) OVER card = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
    AND list(amount) OVER card = list_reverse_sort(list_distinct(list(amount) OVER card))
    AND event_dt <= min(event_dt) OVER card + INTERVAL 20 MINUTES

SELECT DISTINCT
    file_date, transaction_id, card_num, amount_text, oper_result, transaction_date,
    last_name, first_name, patronymic, phone, passport_num
FROM literal_events AS this
SEMI JOIN literal_events AS reject
    ON reject.card_num = this.card_num AND reject.file_date = this.file_date
    AND reject.oper_result = 'REJECT' AND reject.event_dt >= this.event_dt - INTERVAL 20 MINUTES

SELECT transaction_id, event_dt, fio, phone, passport_num, passport_valid_to
FROM mart_rows
WHERE oper_result = 'SUCCESS' AND business_date > passport_valid_to

SELECT transaction_id, event_dt, fio, phone, passport_num
FROM mart_rows
WHERE oper_result = 'SUCCESS' AND business_date > valid_to::DATE

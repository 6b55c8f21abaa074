SELECT DISTINCT file_date, event_dt, fio, phone, passport_num
FROM literal_events
WHERE oper_result = 'SUCCESS' AND valid_to < TIMESTAMP '2021-03-03'

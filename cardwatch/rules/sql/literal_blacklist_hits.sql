SELECT DISTINCT file_date, event_dt, fio, phone, passport_num
FROM literal_events
JOIN literal_blacklist_history USING (passport_num)
WHERE oper_result = 'SUCCESS' AND effective_from::TIMESTAMP <= file_date

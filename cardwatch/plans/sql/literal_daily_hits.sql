-- The literal daily report without its ids.
SELECT event_dt, fio, phone, passport_num, event_type, file_date AS report_dt
FROM (
    SELECT *, 'Pass in blacklist' AS event_type FROM literal_blacklist_hits
    UNION ALL BY NAME
    SELECT *, 'Операции при недействующем договоре' AS event_type FROM literal_expired_account_hits
    UNION ALL BY NAME
    SELECT *, 'Операции в разных городах' AS event_type FROM literal_city_change_hits
    UNION ALL BY NAME
    SELECT *, 'Попытка подбора суммы' AS event_type FROM literal_amount_probe_hits
)

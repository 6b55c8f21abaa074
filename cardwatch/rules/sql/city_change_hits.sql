SELECT DISTINCT transaction_id, event_dt, fio, phone, passport_num FROM city_pairs

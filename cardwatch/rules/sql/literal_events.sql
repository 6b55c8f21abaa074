SELECT *, transaction_date AS event_dt, concat(last_name, ' ', first_name, ' ', patronymic) AS fio FROM literal_mart

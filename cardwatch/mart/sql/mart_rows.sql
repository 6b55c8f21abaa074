SELECT *, transaction_date AS event_dt, concat_ws(' ', last_name, first_name, patronymic) AS fio
FROM linked_operations
WHERE has_terminal AND client_id IS NOT NULL

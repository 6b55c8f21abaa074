SELECT transaction_id, event_dt, fio, phone, passport_num
FROM mart_rows
WHERE oper_result = 'SUCCESS' AND EXISTS (
    SELECT 1
    FROM blacklist_history AS listed
    WHERE listed.passport_num = mart_rows.passport_num
        AND event_dt BETWEEN coalesce(entry_dt, effective_from::TIMESTAMP) AND effective_to::TIMESTAMP
)

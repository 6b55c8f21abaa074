-- The daily report without its ids: each run's hits among the operations delivered that day.
WITH hits AS (
    SELECT *, 'Pass in blacklist' AS event_type
    FROM daily_marts AS this
    WHERE oper_result = 'SUCCESS' AND EXISTS (
        SELECT 1
        FROM blacklist_history AS listed
        WHERE listed.passport_num = this.passport_num
            AND effective_from::TIMESTAMP <= run_date
            AND coalesce(entry_dt, effective_from::TIMESTAMP) <= event_dt
            AND effective_to::TIMESTAMP >= least(event_dt, run_date)
    )
    UNION ALL
    SELECT *, 'Операции при недействующем договоре'
    FROM daily_marts
    WHERE oper_result = 'SUCCESS' AND business_date > valid_to::DATE
    UNION ALL
    SELECT *, 'Операции в разных городах'
    FROM daily_marts AS this
    SEMI JOIN daily_marts AS other
        ON other.run_date = this.file_date AND other.card_num = this.card_num
        AND other.terminal_city <> this.terminal_city
        AND other.event_dt BETWEEN this.event_dt - INTERVAL 1 HOUR AND this.event_dt
    UNION ALL
    SELECT *, 'Попытка подбора суммы'
    FROM daily_marts
    WINDOW card AS (PARTITION BY run_date, card_num ORDER BY event_dt, transaction_id ROWS 3 PRECEDING)
    QUALIFY list(oper_result) OVER card = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
        AND list(amount) OVER card = list_reverse_sort(list_distinct(list(amount) OVER card))
        AND event_dt <= min(event_dt) OVER card + INTERVAL 20 MINUTES
)
SELECT transaction_id, event_dt, fio, phone, passport_num, event_type, run_date AS report_dt
FROM hits
WHERE file_date = run_date

WITH late AS (
    SELECT passport_num, entry_dt, effective_from::TIMESTAMP::DATE AS noticed_on
    FROM blacklist_history
    QUALIFY row_number() OVER (PARTITION BY passport_num ORDER BY effective_from) = 1 AND entry_dt < noticed_on
)
SELECT
    late.*,
    (noticed_on - entry_dt)::INTEGER AS delay_days,
    count(amount) AS n_operations,
    count(DISTINCT client_id) AS n_clients,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS exposed_amount
FROM late
LEFT JOIN mart_rows
    ON mart_rows.passport_num = late.passport_num AND oper_result = 'SUCCESS'
    AND business_date >= entry_dt AND business_date < noticed_on
GROUP BY ALL

WITH changes AS (
    SELECT client_id, changed_on, list(attribute ORDER BY attribute) AS changed
    FROM client_attribute_changes
    WHERE attribute IN ('passport_num', 'phone')
    GROUP BY ALL
), spending AS (
    SELECT
        changes.*, business_date, amount,
        sum(amount) OVER (PARTITION BY client_id, changed_on, business_date) AS daily
    FROM changes JOIN full_mart USING (client_id)
    WHERE oper_result = 'SUCCESS' AND oper_type IN ('PAYMENT', 'WITHDRAW') AND amount > 0
        AND business_date < changed_on + 2
)
SELECT
    client_id, changed_on, changed,
    count(*) FILTER (business_date >= changed_on) AS n_operations,
    CAST(sum(amount) FILTER (business_date >= changed_on) AS decimal(28,2)) AS spent,
    CAST(max(daily) FILTER (business_date < changed_on) AS decimal(28,2)) AS busiest_day_before
FROM spending
GROUP BY client_id, changed_on, changed
HAVING spent > 3 * busiest_day_before

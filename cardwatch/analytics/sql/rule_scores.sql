WITH flags AS (
    SELECT transaction_id, event_type FROM report_hits UNION SELECT transaction_id, 'any' FROM report_hits
), rules AS (
    SELECT unnest([
        'Pass in blacklist', 'Операции при недействующем договоре', 'Операции в разных городах',
        'Попытка подбора суммы', 'any'
    ]) AS event_type
), counts AS (
    SELECT
        event_type,
        count(transaction_id) AS n_flagged,
        count(is_fraud) AS n_reviewed,
        count(*) FILTER (is_fraud = 1) AS n_confirmed,
        (SELECT count(*) FROM judged_operations WHERE is_fraud = 1) - n_confirmed AS n_missed
    FROM rules
    LEFT JOIN flags USING (event_type)
    LEFT JOIN judged_operations USING (transaction_id)
    GROUP BY event_type
)
SELECT *,
    n_confirmed / nullif(n_reviewed, 0) AS hit_precision,
    n_confirmed / nullif(n_confirmed + n_missed, 0) AS hit_recall
FROM counts

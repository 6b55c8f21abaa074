SELECT
    terminal,
    count(DISTINCT card_num) AS n_cards,
    count(DISTINCT card_num) FILTER (transaction_date < fraud_time) AS n_victims,
    n_victims / n_cards AS victim_share
FROM (
    SELECT *, min(transaction_date) FILTER (is_fraud = 1) OVER (PARTITION BY card_num) AS fraud_time
    FROM judged_operations
)
WHERE terminal IS NOT NULL
GROUP BY terminal
HAVING n_victims >= 2

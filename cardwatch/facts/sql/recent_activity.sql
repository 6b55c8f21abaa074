SELECT
    this.transaction_id, this.card_num, this.transaction_date,
    count(other.amount) AS n_60min,
    coalesce(sum(other.amount), 0)::DECIMAL(28, 2) AS amount_60min,
    max(other.amount) AS max_amount_60min,
    count(*) FILTER (
        other.oper_result = 'REJECT' AND other.transaction_date >= this.transaction_date - INTERVAL 20 MINUTES
    ) AS n_rejects_20min
FROM operations AS this
LEFT JOIN operations AS other
    ON other.card_num = this.card_num
    AND other.transaction_id <> this.transaction_id
    AND other.transaction_date BETWEEN this.transaction_date - INTERVAL 60 MINUTES AND this.transaction_date
GROUP BY ALL

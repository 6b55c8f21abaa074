-- Each operation with its last decided verdict, if any.
SELECT *
FROM operations
LEFT JOIN (
    SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, case_id) AS is_fraud
    FROM case_reviews
    WHERE is_fraud IN (0, 1)
    GROUP BY transaction_id
) USING (transaction_id)

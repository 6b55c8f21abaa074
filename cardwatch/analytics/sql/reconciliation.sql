WITH received AS (
    SELECT file_date, count(*) AS n_received, count(reason) AS n_invalid FROM checked_deliveries GROUP BY ALL
), loaded AS (
    SELECT *, transaction_id IN (SELECT transaction_id FROM mart_rows) AS in_mart FROM operations
)
SELECT
    file_date, n_received, n_invalid,
    n_received - n_invalid - count(amount) AS n_surplus,
    count(amount) AS n_loaded,
    count(*) FILTER (business_date < file_date) AS n_late,
    count(*) FILTER (in_mart) AS n_in_mart,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_loaded,
    coalesce(sum(amount) FILTER (in_mart), 0)::DECIMAL(28, 2) AS amount_in_mart
FROM received
LEFT JOIN loaded USING (file_date)
GROUP BY file_date, n_received, n_invalid

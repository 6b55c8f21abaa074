SELECT mart_rows.*, event_types
FROM mart_rows
JOIN (SELECT transaction_id, list(event_type) AS event_types FROM report_hits GROUP BY ALL) USING (transaction_id)

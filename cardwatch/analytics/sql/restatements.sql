SELECT
    transaction_id, event_type,
    if(daily_hits.event_dt IS NULL, 'added', 'withdrawn') AS restatement,
    transaction_date AS event_dt,
    file_date
FROM daily_hits
FULL JOIN report_hits USING (transaction_id, event_type)
JOIN operations USING (transaction_id)
WHERE daily_hits.event_dt IS NULL OR report_hits.event_dt IS NULL

WITH sightings AS (
    SELECT file_date, card_num, transaction_date AS seen_at, terminal_city AS other_city
    FROM operations
    JOIN literal_terminal_history ON terminal_id = terminal AND effective_from::TIMESTAMP <= file_date
)
SELECT DISTINCT file_date, card_num, event_dt, fio, phone, passport_num, other_city
FROM literal_events
JOIN sightings USING (file_date, card_num)
WHERE other_city <> terminal_city AND seen_at >= event_dt - INTERVAL 1 HOUR

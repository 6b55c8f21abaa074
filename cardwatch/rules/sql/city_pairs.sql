-- Each operation with every operation of its card in another city during the hour up to it.
SELECT
    this.*,
    other.transaction_id AS other_transaction_id,
    other.terminal_city AS other_city,
    other.event_dt AS other_dt,
    other.file_date AS other_file_date
FROM mart_rows AS this
JOIN mart_rows AS other
    ON other.card_num = this.card_num
    AND other.terminal_city <> this.terminal_city
    AND other.event_dt BETWEEN this.event_dt - INTERVAL 1 HOUR AND this.event_dt

WITH nearest AS (
    SELECT this.transaction_id, this.card_num, this.business_date, min(epoch(this.event_dt - other.event_dt)) AS seconds
    FROM mart_rows AS this
    LEFT JOIN mart_rows AS other
        ON other.card_num = this.card_num AND other.terminal_city <> this.terminal_city
        AND other.event_dt <= this.event_dt
    GROUP BY ALL
)
SELECT
    limit_minutes, business_date,
    count(*) AS n_operations,
    count(*) FILTER (seconds <= 60 * limit_minutes) AS n_hits,
    count(DISTINCT card_num) FILTER (seconds <= 60 * limit_minutes) AS n_cards
FROM (SELECT *, unnest([5, 15, 30, 60, 120, 1440]) AS limit_minutes FROM nearest)
GROUP BY ALL

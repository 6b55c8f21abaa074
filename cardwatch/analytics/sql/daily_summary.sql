WITH leveled AS (
    SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM (SELECT *, unnest(event_types) AS rule FROM flagged_operations)
), per_operation AS (
    SELECT
        detail_level,
        if(detail_level >= 1, business_date, NULL) AS report_dt,
        if(detail_level >= 2, rule, NULL) AS event_type,
        if(detail_level >= 3, terminal_city, NULL) AS city,
        transaction_id, card_num, client_id, amount,
        count(*) AS n_hits
    FROM leveled
    GROUP BY ALL
)
SELECT
    detail_level, report_dt, event_type,
    city AS terminal_city,
    sum(n_hits)::BIGINT AS n_hits,
    count(*) AS n_operations,
    count(DISTINCT card_num) AS n_cards,
    count(DISTINCT client_id) AS n_clients,
    sum(amount)::DECIMAL(28, 2) AS flagged_amount
FROM per_operation
GROUP BY ALL

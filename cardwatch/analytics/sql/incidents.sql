WITH marked AS (
    SELECT *,
        event_dt > lag(event_dt) OVER (PARTITION BY card_num ORDER BY event_dt) + INTERVAL 1 HOUR AS follows_pause
    FROM flagged_operations
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY card_num ORDER BY event_dt) AS incident FROM marked
)
SELECT
    card_num,
    min(event_dt) AS started_at,
    max(event_dt) AS ended_at,
    count(*) AS n_operations,
    list_unique(flatten(list(event_types)))::BIGINT AS n_rules,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM numbered
GROUP BY card_num, incident

WITH corrected AS (
    SELECT event_type, event_dt, passport_num FROM report_hits
), literal AS (
    SELECT event_type, event_dt, passport_num FROM literal_daily_hits
), alerts AS (
    SELECT *, 'both' AS side FROM (FROM corrected INTERSECT FROM literal)
    UNION ALL
    SELECT *, 'corrected' FROM (FROM corrected EXCEPT FROM literal)
    UNION ALL
    SELECT *, 'literal' FROM (FROM literal EXCEPT FROM corrected)
)
SELECT
    event_type,
    event_dt::DATE AS event_day,
    count(*) FILTER (side = 'both') AS n_both,
    count(*) FILTER (side = 'corrected') AS n_corrected_only,
    count(*) FILTER (side = 'literal') AS n_literal_only
FROM alerts
GROUP BY ALL

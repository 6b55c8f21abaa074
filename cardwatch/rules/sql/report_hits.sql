-- The report without its ids.
SELECT *, event_dt::DATE AS report_dt
FROM (
    SELECT *, 'Pass in blacklist' AS event_type FROM blacklist_hits
    UNION ALL
    SELECT *, 'Операции при недействующем договоре' FROM expired_account_hits
    UNION ALL
    SELECT *, 'Операции в разных городах' FROM city_change_hits
    UNION ALL
    SELECT *, 'Попытка подбора суммы' FROM amount_probe_hits
)

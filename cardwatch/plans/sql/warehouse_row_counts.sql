SELECT 'transactions' AS table_name, file_date AS load_date, count(*) AS n_rows, NULL::BIGINT AS n_open
FROM operations
GROUP BY file_date
UNION ALL
SELECT 'report', report_dt, count(*), NULL FROM daily_hits GROUP BY report_dt
UNION ALL
SELECT entity, effective_from::TIMESTAMP::DATE, count(*), count(*) FILTER (effective_to = '2999-12-31 00:00:00')
FROM corrected_versions
WHERE entity <> 'blacklist' OR deleted_flg = 0
GROUP BY ALL

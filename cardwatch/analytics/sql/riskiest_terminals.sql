WITH terminals AS (
    SELECT
        terminal_city, terminal,
        count(*) AS n_operations,
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM report_hits)) AS n_flagged
    FROM mart_rows
    WHERE terminal_city IS NOT NULL
    GROUP BY ALL
)
SELECT
    terminal_city, terminal,
    row_number() OVER (PARTITION BY terminal_city ORDER BY n_flagged DESC, n_operations, terminal)::INTEGER
        AS city_rank,
    n_operations, n_flagged,
    n_flagged / n_operations AS flagged_share
FROM terminals
WHERE n_flagged > 0
QUALIFY city_rank <= 10

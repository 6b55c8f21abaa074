WITH compared AS (
    SELECT *, max(effective_to) OVER (
        PARTITION BY card_num ORDER BY effective_from, effective_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_to
    FROM stored_cards
)
SELECT
    card_num,
    count(*) AS n_rows,
    count(*) FILTER (effective_to = TIMESTAMP '2999-12-31') AS n_open,
    count(*) FILTER (effective_from <= covered_to) AS n_overlaps,
    count(*) FILTER (effective_from > covered_to + INTERVAL 86 SECONDS) AS n_gaps
FROM compared
GROUP BY card_num
HAVING n_overlaps > 0 OR n_gaps > 0 OR n_open <> 1

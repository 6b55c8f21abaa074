-- The rows, as text, of the files that keep the primary key within their day.
WITH checked AS (
    SELECT *, coalesce(transaction_id, '') = '' OR count(*) OVER (PARTITION BY file_date, transaction_id) > 1 AS offends
    FROM card_transactions
)
SELECT nullif(COLUMNS(* EXCLUDE (file_name, file_date, offends)), '') AS "\0", file_date
FROM checked
QUALIFY NOT bool_or(offends) OVER (PARTITION BY file_date, file_name)

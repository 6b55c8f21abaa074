SELECT file_name, id AS transaction_id, if(id IS NULL, 'missing', 'repeated') AS problem, count(*) AS n_rows
FROM (SELECT file_name, nullif(transaction_id, '') AS id FROM card_transactions)
GROUP BY file_name, id
HAVING id IS NULL OR count(*) > 1

-- Each operation with its four links, looked up in the latest snapshots up to its day; null where one fails.
-- No version lasts beyond the open end.
WITH in_force AS (
    SELECT business_date, entity, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT business_date FROM operations)
    JOIN snapshot_days ON snapshot_date <= business_date
    GROUP BY ALL
), known AS (
    SELECT business_date AS day, entity, key, record FROM in_force JOIN clean_snapshots USING (entity, snapshot_date)
)
SELECT
    operations.*,
    terminals.key IS NOT NULL AS has_terminal,
    cards.key IS NOT NULL AS has_card,
    accounts.key IS NOT NULL AS has_account,
    terminals.record[2] AS terminal_city,
    cards.record[1] AS account,
    accounts.record[1]::TIMESTAMP AS valid_to,
    accounts.record[2] AS client,
    clients.key AS client_id,
    clients.record[1] AS last_name,
    clients.record[2] AS first_name,
    clients.record[3] AS patronymic,
    clients.record[5] AS passport_num,
    clients.record[6]::DATE AS passport_valid_to,
    clients.record[7] AS phone
FROM operations
LEFT JOIN known AS terminals
    ON terminals.entity = 'terminals' AND terminals.day = business_date AND terminals.key = terminal
    AND transaction_date <= TIMESTAMP '2999-12-31'
LEFT JOIN known AS cards
    ON cards.entity = 'cards' AND cards.day = business_date AND cards.key = card_num
LEFT JOIN known AS accounts
    ON accounts.entity = 'accounts' AND accounts.day = business_date AND accounts.key = cards.record[1]
LEFT JOIN known AS clients
    ON clients.entity = 'clients' AND clients.day = business_date AND clients.key = accounts.record[2]

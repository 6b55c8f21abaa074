-- The whole mart once for each run date, from the inputs that had arrived by then.
WITH seen AS (
    SELECT operations.*, run_date
    FROM operations
    JOIN (SELECT DISTINCT file_date AS run_date FROM operations) ON file_date <= run_date
    WHERE transaction_date <= TIMESTAMP '2999-12-31'
), in_force AS (
    SELECT day, entity, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT least(business_date, run_date) AS day FROM seen)
    JOIN snapshot_days ON snapshot_date <= day
    GROUP BY ALL
), known AS (
    SELECT day, entity, key, record FROM in_force JOIN clean_snapshots USING (entity, snapshot_date)
)
SELECT
    seen.*,
    transaction_date AS event_dt,
    terminals.record[2] AS terminal_city,
    accounts.record[1]::TIMESTAMP AS valid_to,
    concat_ws(' ', clients.record[1], clients.record[2], clients.record[3]) AS fio,
    clients.record[7] AS phone,
    clients.record[5] AS passport_num
FROM seen
JOIN known AS terminals
    ON terminals.entity = 'terminals' AND terminals.day = least(business_date, run_date) AND terminals.key = terminal
JOIN known AS cards ON cards.entity = 'cards' AND cards.day = terminals.day AND cards.key = card_num
JOIN known AS accounts ON accounts.entity = 'accounts' AND accounts.day = cards.day AND accounts.key = cards.record[1]
JOIN known AS clients ON clients.entity = 'clients' AND clients.day = cards.day AND clients.key = accounts.record[2]

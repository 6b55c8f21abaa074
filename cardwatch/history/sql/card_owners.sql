-- Ownership can change only at a load, so it is looked up at each load and runs of equal owners are joined.
WITH loads AS (
    SELECT DISTINCT 'cards' AS entity, snapshot_date::TIMESTAMP AS loaded_at
    FROM snapshot_days
    WHERE entity IN ('cards', 'accounts')
), owners AS (
    SELECT keys.key AS card_num, loaded_at, accounts.client
    FROM (SELECT DISTINCT entity, key FROM clean_snapshots) AS keys
    JOIN loads USING (entity)
    LEFT JOIN card_history AS cards
        ON cards.card_num = keys.key AND cards.deleted_flg = 0
        AND loaded_at::TEXT BETWEEN cards.effective_from AND cards.effective_to
    LEFT JOIN account_history AS accounts
        ON accounts.account = cards.account AND accounts.deleted_flg = 0
        AND loaded_at::TEXT BETWEEN accounts.effective_from AND accounts.effective_to
    QUALIFY accounts.client IS DISTINCT FROM lag(accounts.client) OVER (PARTITION BY keys.key ORDER BY loaded_at)
)
SELECT
    card_num, client,
    loaded_at::TEXT AS owned_from,
    coalesce(
        lead(loaded_at) OVER (PARTITION BY card_num ORDER BY loaded_at) - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31'
    )::TEXT AS owned_to
FROM owners
QUALIFY client IS NOT NULL

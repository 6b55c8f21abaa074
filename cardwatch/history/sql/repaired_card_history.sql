WITH starts AS (
    SELECT *
    FROM stored_cards
    QUALIFY row_number() OVER (PARTITION BY card_num, effective_from ORDER BY deleted_flg, account) = 1
), changes AS (
    SELECT *
    FROM starts
    WINDOW card AS (PARTITION BY card_num ORDER BY effective_from)
    QUALIFY account IS DISTINCT FROM lag(account) OVER card OR deleted_flg IS DISTINCT FROM lag(deleted_flg) OVER card
)
SELECT
    card_num, account,
    strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(coalesce(
        lead(effective_from) OVER (PARTITION BY card_num ORDER BY changes.effective_from) - INTERVAL 1 SECOND,
        TIMESTAMP '2999-12-31'
    ), '%Y-%m-%d %H:%M:%S') AS effective_to,
    deleted_flg
FROM changes

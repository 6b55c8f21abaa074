WITH pairs AS (
    SELECT *, lag(record) OVER (PARTITION BY key ORDER BY effective_from) AS previous
    FROM corrected_versions
    WHERE entity = 'clients' AND deleted_flg = 0
    QUALIFY previous IS NOT NULL
), attributes AS (
    SELECT
        key AS client_id,
        effective_from::TIMESTAMP::DATE AS changed_on,
        unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num', 'passport_valid_to', 'phone'])
            AS attribute,
        unnest(previous) AS old_value,
        unnest(record) AS new_value
    FROM pairs
)
SELECT * FROM attributes WHERE old_value IS DISTINCT FROM new_value

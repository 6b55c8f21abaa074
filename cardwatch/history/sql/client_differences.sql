WITH incoming AS (
    SELECT key, record
    FROM clean_snapshots
    WHERE entity = 'clients' AND snapshot_date = (SELECT min(snapshot_date) FROM client_snapshots)
), live AS (
    SELECT client_id AS key, [
        nullif(value, '') FOR value IN [
            last_name, first_name, patronymic, date_of_birth::TEXT, passport_num, passport_valid_to::TEXT, phone
        ]
    ] AS record
    FROM stored_client_hist
    WHERE client_id <> '' AND deleted_flg = 0
        AND (SELECT min(snapshot_date) FROM client_snapshots) BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY effective_from DESC, record) = 1
), differences AS (
    SELECT key, coalesce(incoming.record, live.record) AS shown,
        CASE WHEN live.key IS NULL THEN 'new' WHEN incoming.key IS NULL THEN 'deleted' ELSE 'changed' END AS change_type
    FROM incoming
    FULL JOIN live USING (key)
    WHERE incoming.record IS DISTINCT FROM live.record
)
SELECT
    key AS client_id, shown[1] AS last_name, shown[2] AS first_name, shown[3] AS patronymic,
    shown[4]::DATE AS date_of_birth, shown[5] AS passport_num, shown[6]::DATE AS passport_valid_to,
    shown[7] AS phone, change_type
FROM differences

WITH children AS (
    SELECT
        entity, snapshot_date,
        key AS child_key,
        record[-1] AS parent_key,
        if(entity = 'cards', 'accounts', 'clients') AS parent_entity
    FROM clean_snapshots
    WHERE entity IN ('cards', 'accounts')
), dated AS (
    SELECT children.*, days.snapshot_date AS parent_date
    FROM children
    ASOF LEFT JOIN snapshot_days AS days ON days.entity = parent_entity AND children.snapshot_date >= days.snapshot_date
)
SELECT entity, snapshot_date, child_key, parent_key
FROM dated
ANTI JOIN clean_snapshots AS parents
    ON parents.entity = parent_entity AND parents.key = parent_key AND parents.snapshot_date = parent_date

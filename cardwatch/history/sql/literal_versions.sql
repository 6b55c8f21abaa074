-- Clients and cards, whose snapshots are compared with the live row as stored, nulls never differing.
WITH RECURSIVE states AS (
    SELECT DISTINCT entity, key, 0::BIGINT AS snapshot_no, NULL::TIMESTAMP AS loaded_at,
        NULL::TEXT AS change, NULL::TEXT[] AS live, NULL::TEXT[] AS stored
    FROM daily_records
    WHERE entity IN ('clients', 'cards')
    UNION ALL
    SELECT today.entity, today.key, today.snapshot_no, today.loaded_at,
        CASE
            WHEN states.live IS NULL THEN if(today.record IS NULL, NULL, 'new')
            WHEN today.record IS NULL THEN 'deleted'
            WHEN list_bool_or([states.live[field] <> today.record[field] FOR field IN [1, 2, 5, 6, 7]]) THEN 'changed'
        END AS found,
        if(found IS NULL, states.live, today.record),
        coalesce(today.record, states.live)
    FROM states
    JOIN daily_records AS today
        ON today.entity = states.entity AND today.key = states.key AND today.snapshot_no = states.snapshot_no + 1
)
SELECT
    entity, key,
    stored AS record,
    loaded_at::TEXT AS effective_from,
    coalesce((
        SELECT min(later.loaded_at) - INTERVAL 86 SECONDS
        FROM states AS later
        WHERE later.entity = states.entity AND later.key = states.key
            AND later.loaded_at > states.loaded_at AND later.change IN ('changed', 'deleted')
    ), TIMESTAMP '2999-12-31')::TEXT AS effective_to,
    (change = 'deleted')::INTEGER AS deleted_flg
FROM states
WHERE change IS NOT NULL

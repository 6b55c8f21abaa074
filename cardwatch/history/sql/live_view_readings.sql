-- After each run, an entity's view shows its latest cleaned snapshot.
WITH in_force AS (
    SELECT load_date, entity, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT snapshot_date AS load_date FROM snapshot_days)
    JOIN snapshot_days ON snapshot_date <= load_date
    GROUP BY ALL
)
SELECT load_date, entity, key AS entity_key, record AS attributes
FROM in_force JOIN clean_snapshots USING (entity, snapshot_date)

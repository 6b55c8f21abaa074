-- Every key on every snapshot day of its entity; the record is null where the key is missing.
SELECT entity, key, snapshot_no, snapshot_date::TIMESTAMP AS loaded_at, record
FROM (SELECT DISTINCT entity, key FROM clean_snapshots)
JOIN snapshot_days USING (entity)
LEFT JOIN clean_snapshots USING (entity, key, snapshot_date)

SELECT entity, snapshot_date, row_number() OVER (PARTITION BY entity ORDER BY snapshot_date) AS snapshot_no
FROM (SELECT DISTINCT entity, snapshot_date FROM snapshot_rows)

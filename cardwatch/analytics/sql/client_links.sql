-- Every pair of clients who ever had the same passport or phone.
WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS value FROM client_snapshots
    UNION
    SELECT client_id, 'phone', phone FROM client_snapshots
)
SELECT DISTINCT one.client_id, other.client_id AS linked_id
FROM held AS one
JOIN held AS other USING (kind, value)
WHERE value <> '' AND one.client_id <> '' AND other.client_id <> ''

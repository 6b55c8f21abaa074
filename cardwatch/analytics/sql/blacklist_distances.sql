-- No shortest chain is longer than its ring has clients.
WITH RECURSIVE walks AS (
    SELECT DISTINCT client_id, 0 AS links, client_id AS listed_id
    FROM client_snapshots
    WHERE client_id <> '' AND passport_num <> '' AND passport_num IN (SELECT passport_num FROM blacklist_snapshots)
    UNION
    SELECT linked_id, links + 1, listed_id
    FROM walks
    JOIN client_links USING (client_id)
    JOIN client_rings USING (client_id)
    WHERE links < ring_size
)
SELECT client_id, min(links) AS distance, first(listed_id ORDER BY links, listed_id) AS nearest_client_id
FROM walks
GROUP BY client_id

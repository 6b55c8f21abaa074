WITH RECURSIVE reach AS (
    SELECT DISTINCT client_id, client_id AS reached FROM client_snapshots WHERE client_id <> ''
    UNION
    SELECT reach.client_id, linked_id FROM reach JOIN client_links ON client_links.client_id = reached
)
SELECT client_id, min(reached) AS ring_id, count(*) AS ring_size FROM reach GROUP BY client_id

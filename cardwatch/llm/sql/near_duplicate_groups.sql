WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), shingled AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM worded, generate_series(1, least(len(words), greatest(len(words) - 4, 1))) AS starts(first)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), linked AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sized a ON a.doc_id = shared.doc_id JOIN sized b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT linked.doc_id, member FROM linked JOIN reached ON reached.doc_id = other_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(member) FROM reached WHERE reached.doc_id = sized.doc_id) AS component_id,
    (SELECT count(*) FROM linked WHERE linked.doc_id = sized.doc_id) AS n_links
FROM sized

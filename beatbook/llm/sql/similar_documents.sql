WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingle_sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other USING (shingle) WHERE one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE doc_id = own.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = own.doc_id) AS n_links
FROM shingle_sets own

-- Each document's number of distinct five-word shingles, the smallest id that links of similarity 0.8 lead to, and
-- the number of other documents that it links to.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = r.doc_id) AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = r.doc_id AND other <> one) AS n_links
FROM reachable r
GROUP BY doc_id

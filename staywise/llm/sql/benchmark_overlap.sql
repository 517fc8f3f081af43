-- Each document's words that lie in a window of 13 words of a benchmark item, or in the whole of a shorter item.
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest([{'first': i, 'run': words[i:i + n - 1]} FOR i IN range(1, len(words) - n + 2)], max_depth := 2)
    FROM texts, (SELECT DISTINCT len(run) AS n FROM windows)
), hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(first, first + len(run)))))) AS n,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM runs JOIN windows USING (run)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL

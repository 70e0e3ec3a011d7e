-- Every shingle of every document is looked up, for benchmark items of five words or more.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT kind, id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM worded
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE kind = 'item'
), found AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE kind = 'document'
    GROUP BY id, item_id, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id,
       max(containment) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id

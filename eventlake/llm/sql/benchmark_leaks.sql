-- Every item against every document, for items of at least five words.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, item_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM (SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts)
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM shingles WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) / item_shingles AS containment, count(*) AS shared_shingles, item_shingles
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles

-- For every document, the words that lie in an occurrence of a window of the benchmark.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), numbered AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        unnest(range(len(words))) AS first
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM numbered
), item_windows AS (
    SELECT id AS item_id, next_words AS phrase, len(next_words) AS n
    FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
), document_windows AS (
    SELECT id, first, next_words[1:n] AS phrase
    FROM ahead, (SELECT DISTINCT n FROM item_windows)
    WHERE NOT is_item AND len(next_words) >= n
), hits AS (
    SELECT id, item_id, unnest(range(first, first + n)) AS hit_word
    FROM document_windows JOIN item_windows USING (phrase)
), per_document AS (
    SELECT id, count(DISTINCT hit_word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    per_document.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN per_document USING (id)
WHERE NOT is_item

WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::varchar, true, text FROM benchmark)
), starts AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS first FROM texts
), windows AS (
    SELECT item_id, words[first:first + 9] AS phrase
    FROM starts WHERE is_item AND (first = 1 OR first + 9 <= len(words))
), passages AS (
    SELECT doc_id, first, words[first:first + size - 1] AS phrase
    FROM starts, (SELECT DISTINCT len(phrase) AS size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + len(phrase))) AS word FROM passages JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, list_distinct(list(word)) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated,
    coalesce(len([word FOR word IN hit IF NOT list_contains(hit, word - 1)]), 0) AS n_passages
FROM texts LEFT JOIN found USING (doc_id)
WHERE NOT is_item

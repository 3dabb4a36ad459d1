-- uses: document_words
WITH windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS phrase
    FROM document_words
), judged AS (
    SELECT *, len(phrase) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS later FROM windows
), marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
), cuts AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (opens) AS n_cuts
FROM documents LEFT JOIN cuts USING (doc_id)
GROUP BY doc_id

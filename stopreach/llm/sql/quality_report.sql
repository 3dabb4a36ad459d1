-- uses: document_words, document_lines
WITH windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 2 FOLLOWING) AS phrase
    FROM document_words
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM windows
), marked AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated FROM judged
), of_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::bigint AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::bigint AS n_symbols,
        count(*) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
), hosted AS (
    SELECT doc_id, source, md5(coalesce(text, '')) AS content FROM documents
), folded AS (
    SELECT *, regexp_extract_all(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789', 'abcdefghijklmnopqrstuvwxyz000000000'),
        '[^\x20\x09-\x0D]+') AS words
    FROM document_lines JOIN hosted USING (doc_id)
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, words) > 10 AS boilerplate
    FROM folded WHERE len(words) > 0
), of_lines AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (boilerplate) AS n_boilerplate_lines,
        coalesce(sum(len(words)) FILTER (boilerplate), 0)::bigint AS n_boilerplate_words
    FROM documents LEFT JOIN counted USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND (100 * n_boilerplate_words <= 50 * n_words OR n_words - n_boilerplate_words >= 50) AS kept,
    n_boilerplate_lines, n_boilerplate_words
FROM of_words JOIN of_lines USING (doc_id)

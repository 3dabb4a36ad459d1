-- uses: document_lines
WITH trimmed AS (
    SELECT doc_id, place, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line
    FROM document_lines
), windows AS (
    SELECT *, list(line) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 2 FOLLOWING) AS lines
    FROM trimmed WHERE line <> ''
), judged AS (
    SELECT *, len(lines) = 3 AND row_number() OVER (PARTITION BY lines ORDER BY doc_id, place) > 1 AS later FROM windows
), marked AS (
    SELECT doc_id, place, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NOT TRUE), '')) AS kept_sha256
FROM documents LEFT JOIN document_lines USING (doc_id) LEFT JOIN marked USING (doc_id, place)
GROUP BY doc_id

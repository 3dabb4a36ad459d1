SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place
FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)

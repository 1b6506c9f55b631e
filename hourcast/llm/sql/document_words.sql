SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
    generate_subscripts(words, 1) AS position
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)

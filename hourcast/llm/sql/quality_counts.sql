WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM {{document_words}}
), judged AS (
    SELECT doc_id, position, word,
        position + 7 <= n_words AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeated
    FROM windows
), of_words AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars,
        count(*) FILTER (covered) AS n_repeat_words
    FROM (
        SELECT *, bool_or(repeated) OVER (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS covered
        FROM judged
    )
    GROUP BY doc_id
), of_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(word_chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM documents LEFT JOIN of_words USING (doc_id) LEFT JOIN of_lines USING (doc_id)
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM counts

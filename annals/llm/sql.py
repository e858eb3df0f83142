"""DuckDB reference SQL for the corpus queries it can express, using different methods from Spark."""

_LOWERCASE_TEXT_EXPR = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

# ``document_likelihoods`` without the PPM columns. DuckDB has no CRC-32, so it is computed inline.
UNIGRAM_LIKELIHOODS = rf"""
WITH folds AS (
    SELECT *, xor(4294967295, list_reduce(
        [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
        lambda crc, byte: list_reduce(
            range(8), lambda rest, step: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)),
        4294967295)) % 5 = 1 AS held_out
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM folds
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       fsum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

# Only valid for conversations that fit in a single part.
RENDERED_CONVERSATIONS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
),
logged AS (
    SELECT conv_id, list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10)
                         ORDER BY turn NULLS LAST, role, sha256(text)) AS said
    FROM turns GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0 AS part, len(said) AS n_turns, count(*) AS n_copies,
       array_to_string(said, '') AS text
FROM logged a
WHERE NOT EXISTS (
    SELECT 1 FROM logged b WHERE len(b.said) > len(a.said) AND b.said[:len(a.said)] = a.said
)
GROUP BY said
"""

_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM items WHERE size > 0
),
places AS (
    SELECT doc_id, unnest(generate_series(1, len(words))) AS start,
           unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words))]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM places JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

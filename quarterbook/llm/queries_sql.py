"""DuckDB equivalents of the parts of ``quarterbook.llm.queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from quarterbook.llm.corpus import WORD_PATTERN

_WORDS_SQL = f"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
FROM documents
"""

# Bitwise CRC-32 of ``doc_id`` as a decimal string.
_ID_CHECKSUM_SQL = """
xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> b & 1)::BIGINT FOR b IN range(8)]
             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next)), 4294967295))
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM ({_WORDS_SQL}) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT c.doc_id, other
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(degree, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS degree FROM links GROUP BY doc_id) USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 5
"""

# Covers only the ``language_model_scores`` columns that do not depend on the neural network.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token
    FROM (SELECT *, {_ID_CHECKSUM_SQL} % 10 = 0 AS held_out FROM ({_WORDS_SQL}))),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""

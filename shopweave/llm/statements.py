"""DuckDB SQL reference queries that the tests use to validate three of the corpus jobs."""

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.components, other.components)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

LINE_DEDUP_DIGESTS_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

SUBSTRING_DEDUP_DIGESTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
), repeats AS (
    SELECT doc_id, place, word,
           len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY array_to_string(run, ' '))
               AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

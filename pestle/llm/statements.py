"""DuckDB reference implementations of the queries that SQL can fully express, for testing and documentation."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.weights, v.weights), lambda w: w[1] * w[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM spaced
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM meetings JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 75 * (l.n_shingles + r.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(words, lambda word, place: words[place : place + 4])) AS run FROM pieces
), totals AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, run[1 : size] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(run, 1) AS size FROM starts) GROUP BY ALL HAVING f >= 100
), absorbed AS (
    SELECT lang, words[first : last] AS words, f
    FROM frequent, generate_series(1, 5) AS firsts(first), generate_series(1, 5) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), weakest AS (
    SELECT p.lang, array_to_string(p.words, ' ') AS phrase, p.f AS a, l.f AS l, r.f AS r, n,
           (1000::HUGEINT * p.f * n // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent ANTI JOIN absorbed USING (lang, words, f)) p
    JOIN frequent l ON l.lang = p.lang AND l.words = p.words[1 : k]
    JOIN frequent r ON r.lang = p.lang AND r.words = p.words[k + 1 :]
    JOIN totals t ON t.lang = p.lang
    QUALIFY row_number() OVER (PARTITION BY p.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
"""

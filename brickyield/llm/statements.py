"""Reference DuckDB SQL implementations of three of the queries, intended for small tables."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, words[place:place + 1] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS place FROM split)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

BACKOFF_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM documents),
grams AS (
    SELECT *, lag(c) OVER in_text AS b, lag(c, 2) OVER in_text AS a
    FROM (SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS one,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS two,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS three
    FROM grams),
scored AS (
    SELECT doc_id, one = 0 AS unseen,
        (place > 1 AND two = 0) OR (place > 2 AND three = 0) AS backed_off,
        CASE
            WHEN three > 0 THEN three / lag(two) OVER in_text
            WHEN two > 0 THEN pow(0.4, least(place, 3) - 2) * two / lag(one) OVER in_text
            ELSE pow(0.4, least(place, 3) - 1) * greatest(one, 0.4) / greatest(total, 1)
        END AS score
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words,
    count(*) FILTER (backed_off) AS n_backed_off, count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM split LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

"""Plain DuckDB statements of what the exact operators return. The tests hold the jobs to them."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 75 * (a.n_shingles + b.n_shingles - n_common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, component_id
FROM documents
JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.place, q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.place <> c.place
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

"""Brute-force DuckDB reference SQL for the two near-duplicate queries. Assumes small tables with unique ids."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT links.partner, other FROM reached JOIN links USING (vec_id) WHERE other < links.partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

TEXT_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words || ['']) AS word, generate_subscripts(words || [''], 1) AS place
    FROM split
), shingles AS (
    SELECT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM words QUALIFY place <= greatest(n - 4, 1)
), bags AS MATERIALIZED (
    SELECT doc_id, run, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM shingles GROUP BY doc_id, run
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM bags a JOIN bags b ON a.run = b.run AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT links.partner, other FROM reached JOIN links USING (doc_id) WHERE other < links.partner
)
SELECT doc_id, min(other) AS class_id, doc_id = min(other) AS kept FROM reached GROUP BY doc_id
"""

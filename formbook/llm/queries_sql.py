"""Brute-force DuckDB reference implementations of the corpus queries, for tests on small tables."""

_WORD = r"'[^\x20\x09-\x0D]+'"


def _components_sql(id_column: str) -> str:
    """Build CTEs that label ``nodes`` with the minimum ID in their connected component. ``links`` must be symmetric."""
    return f"""
    reached({id_column}, other) AS (
        SELECT {id_column}, {id_column} FROM nodes
        UNION SELECT {id_column}, links.other FROM reached JOIN links ON reached.other = links.one
    ),
    components AS (SELECT {id_column}, min(other) AS component_id FROM reached GROUP BY ALL)"""


EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),{_components_sql("vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM nodes JOIN components USING (vec_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}
    ) AS words
    FROM documents
),
nodes AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),{_components_sql("doc_id")}
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM nodes JOIN components USING (doc_id)
"""

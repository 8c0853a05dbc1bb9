"""DuckDB reference queries for the jobs in ``queries`` whose results can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), hosts AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT source, trimmed, true AS dropped
    FROM lines JOIN hosts USING (source)
    WHERE trimmed <> ''
    GROUP BY source, trimmed, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 10 * count(DISTINCT doc_id) > pages
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS text,
           count(*) AS n_lines, count(dropped) AS n_dropped_lines
    FROM lines LEFT JOIN boilerplate USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, n_chars,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

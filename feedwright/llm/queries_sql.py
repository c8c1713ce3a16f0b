"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

# Transitive closure of the similarity graph. `width` is words per shingle; `percent` is the Jaccard threshold.
_REACHABILITY_CTE = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(greatest(len(words) - {width} + 1, 1)), lambda i: array_to_string(words[i + 1:i + {width}], ' ')
  )) AS shingle
  FROM words WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_common >= {percent} * (a.n_shingles + b.n_shingles - n_common)
), reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT reach.doc_id, other FROM reach JOIN links ON one = reached
)"""

JACCARD_CLASSES = f"""{_REACHABILITY_CTE.format(width=4, percent=85)}
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

MINHASH_CLASSES = f"""{_REACHABILITY_CTE.format(width=2, percent=80)}
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

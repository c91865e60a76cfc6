-- The three nearest other minority embeddings of each, ties to the smaller id.
WITH u AS (
  SELECT vec_id, embedding::DOUBLE[] AS e
  FROM embeddings
  WHERE label = 1 AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x::DOUBLE))) = 0
), d AS (
  SELECT a.vec_id AS seed_id, b.vec_id AS neighbor_id, sqrt(list_reduce(list_transform(list_zip(a.e, b.e), lambda x: (x[1] - x[2]) * (x[1] - x[2])), lambda p, q: p + q)) AS distance
  FROM u a JOIN u b ON a.vec_id <> b.vec_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY distance, neighbor_id) AS rank FROM d
)
SELECT seed_id, rank::INTEGER AS rank, neighbor_id, distance FROM r WHERE rank <= 3

-- Class balance after oversampling: the gate opens, N - P rows are added and p becomes n.
WITH c AS (
  SELECT count(*) FILTER (WHERE is_target = 1) AS p, count(*) AS t FROM cust_features
), g AS (
  SELECT p, t - p AS n, coalesce(t - p > 0 AND p::DOUBLE / nullif(t - p, 0)::DOUBLE < 0.3, false) AS open FROM c
), a AS (
  SELECT CASE WHEN open THEN n ELSE p END AS p, n FROM g
)
SELECT p::BIGINT AS p, (p + n)::BIGINT AS total, n::BIGINT AS n,
       CASE WHEN n > 0 THEN p::DOUBLE / n::DOUBLE END AS ratio
FROM a

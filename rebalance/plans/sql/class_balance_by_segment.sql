-- Imbalance per segment, trimmed of Unicode white space and lower-cased.
WITH s AS (
  SELECT lower(regexp_replace(segment, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS segment, is_target
  FROM cust_features
), c AS (
  SELECT segment, count(*) FILTER (WHERE is_target = 1)::BIGINT AS p,
         (count(*) - count(*) FILTER (WHERE is_target = 1))::BIGINT AS n
  FROM s GROUP BY segment
)
SELECT segment, p, n, CASE WHEN n > 0 THEN p::DOUBLE / n::DOUBLE END AS ratio FROM c

-- Imbalance per snapshot date.
WITH c AS (
  SELECT snapshot_date, count(*) FILTER (WHERE is_target = 1)::BIGINT AS p,
         (count(*) - count(*) FILTER (WHERE is_target = 1))::BIGINT AS n
  FROM cust_features GROUP BY snapshot_date
)
SELECT snapshot_date, p, n, CASE WHEN n > 0 THEN p::DOUBLE / n::DOUBLE END AS ratio FROM c

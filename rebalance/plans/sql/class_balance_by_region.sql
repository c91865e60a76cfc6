-- Imbalance per region of the branch list.
WITH c AS (
  SELECT branch_id, count(*) FILTER (WHERE is_target = 1) AS p, count(*) AS total
  FROM cust_features GROUP BY branch_id
), r AS (
  SELECT b.region, sum(coalesce(c.p, 0))::BIGINT AS p,
         sum(coalesce(c.total, 0) - coalesce(c.p, 0))::BIGINT AS n
  FROM branches b LEFT JOIN c ON b.branch_id = c.branch_id GROUP BY b.region
)
SELECT region, p, n, CASE WHEN n > 0 THEN p::DOUBLE / n::DOUBLE END AS ratio FROM r

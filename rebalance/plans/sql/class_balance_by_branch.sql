-- Imbalance per branch of the branch list; branches without rows show zeros.
WITH c AS (
  SELECT branch_id, count(*) FILTER (WHERE is_target = 1) AS p, count(*) AS total
  FROM cust_features GROUP BY branch_id
), j AS (
  SELECT b.branch_id, b.branch_name, b.region,
         coalesce(c.p, 0)::BIGINT AS p, (coalesce(c.total, 0) - coalesce(c.p, 0))::BIGINT AS n
  FROM branches b LEFT JOIN c ON b.branch_id = c.branch_id
)
SELECT branch_id, branch_name, region, p, n,
       CASE WHEN n > 0 THEN p::DOUBLE / n::DOUBLE END AS ratio,
       (n > 0 AND coalesce(p::DOUBLE / nullif(n, 0)::DOUBLE < 0.3, false)) AS gate_open
FROM j

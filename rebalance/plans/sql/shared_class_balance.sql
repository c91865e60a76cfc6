-- Class balance of five tables under their minority rules.
WITH c AS (
  SELECT 'embeddings' AS table_name, count(*) FILTER (WHERE label = 1) AS p, count(*) AS t FROM embeddings
  UNION ALL SELECT 'customer', count(*) FILTER (WHERE c_acctbal < 0), count(*) FROM customer
  UNION ALL SELECT 'labels', count(*) FILTER (WHERE toxic = 1), count(*) FROM labels
  UNION ALL SELECT 'events', count(*) FILTER (WHERE event_type = 'error'), count(*) FROM events
  UNION ALL SELECT 'orders', count(*) FILTER (WHERE o_orderstatus = 'F'), count(*) FROM orders
)
SELECT table_name, p::BIGINT AS p, (t - p)::BIGINT AS n,
       CASE WHEN t - p > 0 THEN p::DOUBLE / (t - p)::DOUBLE END AS ratio,
       coalesce(t - p > 0 AND p::DOUBLE / nullif(t - p, 0)::DOUBLE < 0.3, false) AS gate_open
FROM c

-- Gate decision and the rows each count policy would add.
WITH c AS (
  SELECT count(*) FILTER (WHERE is_target = 1)::BIGINT AS p,
         (count(*) - count(*) FILTER (WHERE is_target = 1))::BIGINT AS n,
         count(*) FILTER (WHERE is_target = 1
  AND coalesce(isfinite(age::DOUBLE), false)
  AND coalesce(isfinite(tenure_months::DOUBLE), false)
  AND coalesce(isfinite(n_products::DOUBLE), false)
  AND coalesce(isfinite(balance::DOUBLE), false)
  AND coalesce(isfinite(income::DOUBLE), false)
  AND coalesce(isfinite(card_spend_3m::DOUBLE), false)
  AND coalesce(isfinite(utilization::DOUBLE), false)
  AND coalesce(isfinite(logins_30d::DOUBLE), false)
  AND coalesce(isfinite(days_since_last_txn::DOUBLE), false)
  AND coalesce(isfinite(credit_score::DOUBLE), false)
  AND coalesce(isfinite(complaints_12m::DOUBLE), false)
  AND coalesce(isfinite(has_mortgage::DOUBLE), false))::BIGINT AS usable
  FROM cust_features
), g AS (
  SELECT *, coalesce(n > 0 AND p::DOUBLE / nullif(n, 0)::DOUBLE < 0.3, false) AS gate_open,
         CASE WHEN p > 0 THEN ceil((n - p)::DOUBLE / p::DOUBLE)::BIGINT END AS factor
  FROM c
)
SELECT p, n, usable, gate_open, (n - p)::BIGINT AS deficit, factor,
       (CASE WHEN gate_open THEN n - p ELSE 0 END)::BIGINT AS rows_exact,
       (CASE WHEN gate_open THEN usable * factor ELSE 0 END)::BIGINT AS rows_ceil,
       (CASE WHEN gate_open THEN usable * (factor + 1) ELSE 0 END)::BIGINT AS rows_inclusive
FROM g

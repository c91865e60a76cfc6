-- Row counts of one oversampling run (fraction 1.0, exact count).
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
  AND coalesce(isfinite(has_mortgage::DOUBLE), false))::BIGINT AS u
  FROM cust_features
), g AS (SELECT *, coalesce(n > 0 AND p::DOUBLE / nullif(n, 0)::DOUBLE < 0.3, false) AS open FROM c)
SELECT p AS minority_rows, u AS usable_rows,
       (CASE WHEN open THEN u ELSE 0 END)::BIGINT AS seed_rows,
       (CASE WHEN open THEN n - p ELSE 0 END)::BIGINT AS synthetic_rows,
       (p + n + CASE WHEN open THEN n - p ELSE 0 END)::BIGINT AS output_rows,
       (p + CASE WHEN open THEN n - p ELSE 0 END)::BIGINT AS minority_after
FROM g

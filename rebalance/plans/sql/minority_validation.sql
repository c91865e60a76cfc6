-- Customers with a minority row that has a missing or non-finite feature.
WITH m AS (
  SELECT cust_no, list_filter([
    CASE WHEN NOT coalesce(isfinite(age::DOUBLE), false) THEN 'age' END,
    CASE WHEN NOT coalesce(isfinite(tenure_months::DOUBLE), false) THEN 'tenure_months' END,
    CASE WHEN NOT coalesce(isfinite(n_products::DOUBLE), false) THEN 'n_products' END,
    CASE WHEN NOT coalesce(isfinite(balance::DOUBLE), false) THEN 'balance' END,
    CASE WHEN NOT coalesce(isfinite(income::DOUBLE), false) THEN 'income' END,
    CASE WHEN NOT coalesce(isfinite(card_spend_3m::DOUBLE), false) THEN 'card_spend_3m' END,
    CASE WHEN NOT coalesce(isfinite(utilization::DOUBLE), false) THEN 'utilization' END,
    CASE WHEN NOT coalesce(isfinite(logins_30d::DOUBLE), false) THEN 'logins_30d' END,
    CASE WHEN NOT coalesce(isfinite(days_since_last_txn::DOUBLE), false) THEN 'days_since_last_txn' END,
    CASE WHEN NOT coalesce(isfinite(credit_score::DOUBLE), false) THEN 'credit_score' END,
    CASE WHEN NOT coalesce(isfinite(complaints_12m::DOUBLE), false) THEN 'complaints_12m' END,
    CASE WHEN NOT coalesce(isfinite(has_mortgage::DOUBLE), false) THEN 'has_mortgage' END
  ], lambda x: x IS NOT NULL) AS bad
  FROM cust_features WHERE is_target = 1
)
SELECT cust_no, max(bad) AS bad_features, count(*)::BIGINT AS n_rows
FROM m GROUP BY cust_no HAVING max(len(bad)) > 0

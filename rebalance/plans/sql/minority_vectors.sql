-- Usable minority rows as (cust_no, feature list).
SELECT cust_no, [age::DOUBLE, tenure_months::DOUBLE, n_products::DOUBLE, balance::DOUBLE, income::DOUBLE, card_spend_3m::DOUBLE, utilization::DOUBLE, logins_30d::DOUBLE, days_since_last_txn::DOUBLE, credit_score::DOUBLE, complaints_12m::DOUBLE, has_mortgage::DOUBLE] AS features
FROM cust_features
WHERE is_target = 1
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
  AND coalesce(isfinite(has_mortgage::DOUBLE), false)

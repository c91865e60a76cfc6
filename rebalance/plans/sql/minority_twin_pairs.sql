-- Feature lists held by two or more usable minority occurrences.
SELECT [age::DOUBLE + 0.0, tenure_months::DOUBLE + 0.0, n_products::DOUBLE + 0.0, balance::DOUBLE + 0.0, income::DOUBLE + 0.0, card_spend_3m::DOUBLE + 0.0, utilization::DOUBLE + 0.0, logins_30d::DOUBLE + 0.0, days_since_last_txn::DOUBLE + 0.0, credit_score::DOUBLE + 0.0, complaints_12m::DOUBLE + 0.0, has_mortgage::DOUBLE + 0.0] AS features, count(*)::BIGINT AS n_rows,
       list_sort(list_distinct(list(cust_no))) AS cust_nos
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
GROUP BY ALL
HAVING count(*) >= 2

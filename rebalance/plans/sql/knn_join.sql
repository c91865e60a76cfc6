-- The three nearest other usable minority occurrences of each usable occurrence.
WITH u AS (
  SELECT cust_no, row_number() OVER () AS occ,
         age::DOUBLE AS age,
       tenure_months::DOUBLE AS tenure_months,
       n_products::DOUBLE AS n_products,
       balance::DOUBLE AS balance,
       income::DOUBLE AS income,
       card_spend_3m::DOUBLE AS card_spend_3m,
       utilization::DOUBLE AS utilization,
       logins_30d::DOUBLE AS logins_30d,
       days_since_last_txn::DOUBLE AS days_since_last_txn,
       credit_score::DOUBLE AS credit_score,
       complaints_12m::DOUBLE AS complaints_12m,
       has_mortgage::DOUBLE AS has_mortgage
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
), d AS (
  SELECT a.occ, a.cust_no AS seed_cust_no, b.cust_no AS neighbor_cust_no,
         sqrt((a.age - b.age) * (a.age - b.age)
       + (a.tenure_months - b.tenure_months) * (a.tenure_months - b.tenure_months)
       + (a.n_products - b.n_products) * (a.n_products - b.n_products)
       + (a.balance - b.balance) * (a.balance - b.balance)
       + (a.income - b.income) * (a.income - b.income)
       + (a.card_spend_3m - b.card_spend_3m) * (a.card_spend_3m - b.card_spend_3m)
       + (a.utilization - b.utilization) * (a.utilization - b.utilization)
       + (a.logins_30d - b.logins_30d) * (a.logins_30d - b.logins_30d)
       + (a.days_since_last_txn - b.days_since_last_txn) * (a.days_since_last_txn - b.days_since_last_txn)
       + (a.credit_score - b.credit_score) * (a.credit_score - b.credit_score)
       + (a.complaints_12m - b.complaints_12m) * (a.complaints_12m - b.complaints_12m)
       + (a.has_mortgage - b.has_mortgage) * (a.has_mortgage - b.has_mortgage)) AS distance
  FROM u a JOIN u b ON a.occ <> b.occ
), r AS (
  SELECT *, row_number() OVER (PARTITION BY occ ORDER BY distance, neighbor_cust_no) AS rank FROM d
)
SELECT seed_cust_no, rank::INTEGER AS rank, neighbor_cust_no, distance FROM r WHERE rank <= 3

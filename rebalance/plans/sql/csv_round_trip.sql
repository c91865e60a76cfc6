-- The prepared table, as read back from its CSV copy.
SELECT is_target::DOUBLE AS is_target,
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

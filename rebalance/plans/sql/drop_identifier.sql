-- The extract without its customer number.
SELECT * EXCLUDE (cust_no) FROM cust_features

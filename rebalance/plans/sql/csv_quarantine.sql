-- Lines that do not split into the header's fourteen fields.
WITH l AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM extract_lines
), s AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f
  FROM l WHERE line <> 'CUST_NO,age,tenure_months,n_products,balance,income,card_spend_3m,utilization,logins_30d,days_since_last_txn,credit_score,complaints_12m,has_mortgage,IS_TARGET'
)
SELECT file_name, line_no::INTEGER AS line_no, line, len(f)::INTEGER AS n_fields
FROM s WHERE len(f) <> 14

-- Imbalance per delivered file and over all files (file_name null).
WITH l AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM extract_lines
), s AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f
  FROM l WHERE line <> 'CUST_NO,age,tenure_months,n_products,balance,income,card_spend_3m,utilization,logins_30d,days_since_last_txn,credit_score,complaints_12m,has_mortgage,IS_TARGET'
), r AS (
  SELECT file_name, CASE WHEN regexp_matches(trim(f[14]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[14]) AS DOUBLE) END AS IS_TARGET FROM s WHERE len(f) = 14
), c AS (
  SELECT file_name, count(*) FILTER (WHERE IS_TARGET = 1) AS p, count(*) AS t
  FROM r GROUP BY ROLLUP (file_name)
)
SELECT file_name, p::BIGINT AS p, (t - p)::BIGINT AS n,
       CASE WHEN t - p > 0 THEN p::DOUBLE / (t - p)::DOUBLE END AS ratio,
       coalesce(t - p > 0 AND p::DOUBLE / nullif(t - p, 0)::DOUBLE < 0.3, false) AS gate_open
FROM c

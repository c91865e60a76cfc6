-- Typed rows of the data lines of every delivered file.
WITH l AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM extract_lines
), s AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f
  FROM l WHERE line <> 'CUST_NO,age,tenure_months,n_products,balance,income,card_spend_3m,utilization,logins_30d,days_since_last_txn,credit_score,complaints_12m,has_mortgage,IS_TARGET'
)
SELECT file_name, line_no::INTEGER AS line_no,
       CASE WHEN regexp_matches(trim(f[1]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[1]) AS BIGINT) WHEN CASE WHEN regexp_matches(trim(f[1]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(f[1]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_matches(trim(f[1]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS BIGINT) END AS CUST_NO,
       CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS age,
       CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS tenure_months,
       CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS n_products,
       CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS balance,
       CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS income,
       CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS card_spend_3m,
       CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS utilization,
       CASE WHEN regexp_matches(trim(f[9]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[9]) AS DOUBLE) END AS logins_30d,
       CASE WHEN regexp_matches(trim(f[10]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[10]) AS DOUBLE) END AS days_since_last_txn,
       CASE WHEN regexp_matches(trim(f[11]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[11]) AS DOUBLE) END AS credit_score,
       CASE WHEN regexp_matches(trim(f[12]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[12]) AS DOUBLE) END AS complaints_12m,
       CASE WHEN regexp_matches(trim(f[13]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[13]) AS DOUBLE) END AS has_mortgage,
       CASE WHEN regexp_matches(trim(f[14]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[14]) AS DOUBLE) END AS IS_TARGET
FROM s WHERE len(f) = 14

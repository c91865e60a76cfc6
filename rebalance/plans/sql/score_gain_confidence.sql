-- The AUC gain of the oversampled model over the baseline, with its standard error, from every pair of a positive and a negative.
WITH labels AS (
  SELECT cust_no, any_value(is_target) AS label FROM cust_features WHERE is_target IN (0, 1) GROUP BY cust_no
), scored AS (
  SELECT sample_no, cust_no, max(score) FILTER (model_name = 'baseline') AS a, max(score) FILTER (model_name = 'oversampled') AS b
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY sample_no, cust_no
), paired AS (
  SELECT * FROM scored JOIN labels USING (cust_no) WHERE a IS NOT NULL AND b IS NOT NULL
), pairs AS (
  SELECT sample_no, p.cust_no AS pos, n.cust_no AS neg,
         (sign(p.b - n.b) - sign(p.a - n.a)) / 2 AS d
  FROM paired p JOIN paired n USING (sample_no) WHERE p.label = 1 AND n.label = 0
), positives AS (
  SELECT sample_no, count(*) AS n, avg(d) AS gain, var_samp(d) AS variance FROM (SELECT sample_no, pos, avg(d) AS d FROM pairs GROUP BY ALL) GROUP BY sample_no
), negatives AS (
  SELECT sample_no, count(*) AS n, var_samp(d) AS variance FROM (SELECT sample_no, neg, avg(d) AS d FROM pairs GROUP BY ALL) GROUP BY sample_no
), errors AS (
  SELECT sample_no, p.n AS positives, n.n AS negatives, gain AS auc_gain, sqrt(p.variance / p.n + n.variance / n.n) AS standard_error
  FROM positives p JOIN negatives n USING (sample_no)
)
SELECT *, auc_gain - 1.96 * standard_error AS low, auc_gain + 1.96 * standard_error AS high FROM errors

-- Confusion counts, recall and false-positive rate per model and sample at 0.5.
WITH s AS (
  SELECT DISTINCT cust_no, model_name, sample_no, score, scored_at FROM model_scores WHERE score IS NOT NULL
), lab AS (
  SELECT cust_no, min(is_target) AS label FROM cust_features WHERE is_target IN (0, 1) GROUP BY cust_no
), k AS (
  SELECT s.model_name, s.sample_no, s.score, lab.label FROM s JOIN lab ON s.cust_no = lab.cust_no
), c AS (
  SELECT model_name, sample_no,
         count(*) FILTER (WHERE label = 1 AND score >= 0.5)::BIGINT AS tp,
         count(*) FILTER (WHERE label = 1 AND score < 0.5)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 0 AND score >= 0.5)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 0 AND score < 0.5)::BIGINT AS tn
  FROM k GROUP BY model_name, sample_no
)
SELECT model_name, sample_no, tp, fn, fp, tn,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn)::DOUBLE END AS recall,
       CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn)::DOUBLE END AS fpr
FROM c

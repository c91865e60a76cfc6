-- Minority count, total, majority count (null labels included) and their ratio.
SELECT count(*) FILTER (WHERE is_target = 1) AS p,
       count(*) AS total,
       count(*) - count(*) FILTER (WHERE is_target = 1) AS n,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_target = 1) > 0
            THEN (count(*) FILTER (WHERE is_target = 1))::DOUBLE
                 / (count(*) - count(*) FILTER (WHERE is_target = 1))::DOUBLE END AS ratio
FROM cust_features

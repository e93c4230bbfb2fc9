-- The 50 customer versions with most alerts (score >= 0.8); mean score rounded half up to 4 places.
WITH g AS (
  SELECT customer_sk, count(*) AS n,
         count(*) FILTER (WHERE fraud_score >= 0.8 AND NOT isnan(fraud_score)) AS a,
         count(*) FILTER (WHERE isnan(fraud_score)) AS nans, count(fraud_score) AS ns,
         sum(CASE WHEN isnan(fraud_score) THEN 0 ELSE CAST(round(fraud_score * 1e9) AS HUGEINT) END) AS s
  FROM remit_fact GROUP BY customer_sk
)
SELECT g.customer_sk, c.residency_cd, CAST(n AS BIGINT) AS total_transactions, CAST(a AS BIGINT) AS fraud_alerts,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE WHEN ns = 0 THEN NULL
            ELSE sign(s) * ((2 * abs(s) * 10000 + ns * 1000000000) // (2 * ns * 1000000000)) / 10000.0 END
         AS avg_fraud_score
FROM g JOIN customer_versions c USING (customer_sk)
ORDER BY fraud_alerts DESC, customer_sk ASC LIMIT 50

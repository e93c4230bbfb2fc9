-- Share of alerts from the top 10% of current BR customers.
WITH cust AS (
  SELECT c.customer_sk, coalesce(a.n, 0) AS a
  FROM customer_versions c
  LEFT JOIN (SELECT customer_sk, count(*) AS n FROM remit_fact WHERE (fraud_score > 0.8 AND NOT isnan(fraud_score)) GROUP BY 1) a USING (customer_sk)
  WHERE c.valid_to IS NULL AND c.residency_cd = 'BR'
), ranked AS (
  SELECT a, row_number() OVER (ORDER BY a DESC) AS rn, count(*) OVER () AS n FROM cust
)
SELECT 'BR' AS residency, CAST(count(*) AS BIGINT) AS customers,
       CAST(coalesce(ceil(0.1 * count(*)), 0) AS BIGINT) AS top_customers,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS total_alerts,
       CAST(coalesce(sum(a) FILTER (WHERE rn <= ceil(0.1 * n)), 0) AS BIGINT) AS top_alerts,
       CAST(sum(a) FILTER (WHERE rn <= ceil(0.1 * n)) AS DOUBLE) / nullif(sum(a), 0) AS alert_share
FROM ranked

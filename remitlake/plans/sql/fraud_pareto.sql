-- Current customers with alerts ranked by alerts: shares, cumulative share (ties share), priority; ranks 1-100.
WITH pc AS (
  SELECT customer_sk, count(*) AS total_tx, count(*) FILTER (WHERE (fraud_score > 0.8 AND NOT isnan(fraud_score))) AS a, sum(amount_eur) AS vol
  FROM remit_fact GROUP BY customer_sk
), k AS (
  SELECT pc.*, c.cpf_token, c.current_residency_cd
  FROM pc JOIN customer_versions c USING (customer_sk) WHERE c.valid_to IS NULL AND pc.a > 0
), r AS (
  SELECT *, row_number() OVER (ORDER BY a DESC, customer_sk) AS rk,
         sum(a) OVER (ORDER BY a DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(a) OVER () AS tot, count(*) OVER () AS cnt,
         CAST(vol * 100 AS HUGEINT) AS cents
  FROM k
)
SELECT CAST(rk AS INTEGER) AS customer_rank, cpf_token, current_residency_cd, CAST(total_tx AS BIGINT) AS total_tx,
       CAST(a AS BIGINT) AS fraud_alerts, CAST(vol AS DECIMAL(25,2)) AS lifetime_volume_eur,
       ((20000 * a + tot) // (2 * tot)) / 100.0 AS pct_of_total_alerts,
       ((20000 * cum + tot) // (2 * tot)) / 100.0 AS cumulative_pct,
       ((2000 * rk + cnt) // (2 * cnt)) / 10.0 AS customer_percentile,
       sign(cents) * ((2 * abs(cents) + a) // (2 * a)) / 100.0 AS eur_value_per_alert,
       CASE WHEN cum * 10 <= tot * 8 THEN '🎯 TOP 20% (High Priority)' ELSE 'Lower Priority' END AS intervention_priority
FROM r WHERE rk <= 100 ORDER BY customer_rank

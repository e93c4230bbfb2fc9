-- Residency moves per customer against zero-withholding transactions: Pearson correlation.
WITH v AS (
  SELECT customer_id, customer_sk, upper(residency_cd) AS r,
         lag(upper(residency_cd)) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_sk) AS prev
  FROM customer_versions
), moves AS (
  SELECT customer_id, sum(CASE WHEN prev IS NOT NULL AND prev <> r THEN 1 ELSE 0 END) AS moves FROM v GROUP BY 1
), meas AS (
  SELECT c.customer_id, count(*) AS m FROM remit_fact f JOIN customer_versions c USING (customer_sk)
  WHERE f.tax_withheld_eur = 0 GROUP BY 1
), b AS (
  SELECT CAST(moves AS DOUBLE) AS x, CAST(coalesce(m, 0) AS DOUBLE) AS y, moves FROM moves LEFT JOIN meas USING (customer_id)
)
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE moves > 0) AS BIGINT) AS movers,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS moves_measure_corr
FROM b

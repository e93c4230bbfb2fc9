-- Training rows from 2024-04-01 for current customers; history = the customer's rows before as_of minus 7 days.
WITH r AS (
  SELECT row_number() OVER () AS rid, f.*, c.current_residency_cd, c.valid_from
  FROM remit_fact f JOIN customer_versions c ON c.customer_sk = f.customer_sk AND c.valid_to IS NULL
  WHERE CAST(timezone('UTC', f.ingestion_timestamp) AS DATE) >= DATE '2024-04-01'
), h AS (
  SELECT g.customer_sk, count(g.customer_sk) AS n, count(*) FILTER (WHERE isnan(g.fraud_score)) AS nans,
         count(g.fraud_score) FILTER (WHERE NOT isnan(g.fraud_score)) AS ns,
         sum(g.fraud_score) FILTER (WHERE NOT isnan(g.fraud_score)) AS s,
         count(*) FILTER (WHERE g.fraud_score > 0.8 AND NOT isnan(g.fraud_score)) AS a
  FROM remit_fact g WHERE g.ingestion_timestamp < TIMESTAMPTZ '2024-06-30 23:59:59.999999+00' - INTERVAL 7 DAY GROUP BY g.customer_sk
)
SELECT CAST(CASE WHEN r.fraud_score > 0.8 AND NOT isnan(r.fraud_score) THEN 1 ELSE 0 END AS INTEGER) AS fraud_label,
       r.amount_eur, r.amount_brl, r.fx_rate,
       CAST(hour(timezone('UTC', r.ingestion_timestamp)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', r.ingestion_timestamp)) + 1 AS INTEGER) AS day_of_week,
       r.origin_country, r.destination_country,
       CAST(CASE WHEN r.origin_country = r.destination_country THEN 1 ELSE 0 END AS INTEGER) AS domestic_flag,
       r.current_residency_cd,
       CAST(DATE '2024-06-30' - CAST(timezone('UTC', r.valid_from) AS DATE) AS INTEGER) AS days_since_residency_change,
       CAST(coalesce(h.n, 0) AS BIGINT) AS customer_historical_tx_count,
       CASE WHEN h.nans > 0 THEN 'NaN'::DOUBLE WHEN h.ns > 0 THEN h.s / h.ns ELSE 0.0 END AS customer_avg_fraud_score,
       CAST(coalesce(h.a, 0) AS BIGINT) AS customer_prior_fraud_count,
       r.kyc_verified, r.pci_compliant
FROM r LEFT JOIN h USING (customer_sk)

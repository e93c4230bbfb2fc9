-- Tax leakage over the stored fact plus the rows loaded from the feed.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_time DESC) AS rn,
         min(arrival_time) OVER (PARTITION BY transaction_id) AS first_arrival,
         max(arrival_time) OVER (PARTITION BY transaction_id) AS last_arrival
  FROM remit_feed
), d AS (
  SELECT * EXCLUDE (rn, customer_id, origin_country, destination_country), trim(customer_id) AS cid,
         upper(trim(origin_country)) AS oc, upper(trim(destination_country)) AS dc
  FROM f WHERE rn = 1
), k AS (
  SELECT d.transaction_id, arg_max(v.customer_sk, [epoch_us(v.valid_from), v.customer_sk]) AS sk
  FROM d JOIN customer_versions v ON v.customer_id = d.cid AND v.valid_from <= d.event_time
       AND (v.valid_to IS NULL OR d.event_time < v.valid_to)
  GROUP BY d.transaction_id
), loaded AS (
  SELECT CAST(('0x' || substr(sha256(d.transaction_id), 1, 15)) AS BIGINT) AS transaction_sk,
         k.sk AS customer_sk,
         CAST(strftime(timezone('UTC', d.first_arrival), '%Y%m%d') AS BIGINT) AS date_sk,
         CAST(year(timezone('UTC', d.first_arrival)) * 10 + CASE d.oc WHEN 'IE' THEN 1 ELSE 2 END AS BIGINT) AS tax_period_sk,
         CAST(NULL AS BIGINT) AS residency_sk, d.transaction_id, CAST(NULL AS VARCHAR) AS remit_reference,
         d.amount_eur, d.amount_brl, d.fx_rate, d.tax_withheld_eur, d.tax_withheld_brl,
         r.rate_pct AS expected_tax_rate, d.fraud_score,
         CASE WHEN d.fraud_score IS NULL THEN NULL ELSE d.fraud_score > 0.8 AND NOT isnan(d.fraud_score) END AS fraud_flag,
         d.fraud_reason, d.processing_latency_ms, d.transaction_type, d.channel, d.oc AS origin_country,
         d.dc AS destination_country, CAST(NULL AS VARCHAR) AS compliance_status, d.kyc_verified, d.pci_compliant,
         d.first_arrival AS ingestion_timestamp, d.last_arrival AS last_updated_timestamp,
         CAST(NULL AS DOUBLE) AS data_quality_score, d.source_system
  FROM d JOIN k USING (transaction_id)
  LEFT JOIN tax_rates r ON r.tax_period_sk = year(timezone('UTC', d.first_arrival)) * 10 + CASE d.oc WHEN 'IE' THEN 1 ELSE 2 END
  WHERE d.oc IN ('IE', 'BR') AND d.amount_eur IS NOT NULL AND d.amount_brl IS NOT NULL
), fact AS (
  SELECT customer_sk, date_sk, tax_period_sk, amount_eur, tax_withheld_eur FROM remit_fact
  UNION ALL
  SELECT customer_sk, date_sk, tax_period_sk, amount_eur, tax_withheld_eur FROM loaded
)
, g AS (
  SELECT CAST(f.date_sk // 10000 AS INTEGER) AS fiscal_year_ie,
         CAST(((f.date_sk // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
         c.residency_cd AS country,
         CAST(sum(f.tax_withheld_eur) AS DECIMAL(25,2)) AS total_tax_withheld,
         CAST(sum(f.amount_eur * r.rate_pct) AS DECIMAL(31,6)) AS expected_tax
  FROM fact f JOIN customer_versions c USING (customer_sk) JOIN tax_rates r USING (tax_period_sk)
  GROUP BY ALL
)
SELECT *, CASE WHEN expected_tax = 0 OR total_tax_withheld IS NULL THEN NULL
               ELSE CAST(expected_tax - total_tax_withheld AS DOUBLE) / CAST(expected_tax AS DOUBLE) END AS leakage_pct
FROM g ORDER BY leakage_pct DESC NULLS LAST

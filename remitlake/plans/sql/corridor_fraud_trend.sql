-- Daily fraud metrics per country pair over the 31 days ending 2024-06-30 (UTC).
-- Means are rounded half up from exact integer sums (scores scaled by 1e9).
WITH f AS (
  SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS transaction_date,
         (fraud_score > 0.8 AND NOT isnan(fraud_score)) AS alert,
         CASE WHEN isnan(fraud_score) THEN 0 ELSE CAST(round(fraud_score * 1e9) AS HUGEINT) END AS s9
  FROM remit_fact
  WHERE CAST(timezone('UTC', ingestion_timestamp) AS DATE) >= DATE '2024-05-31'
), g AS (
  SELECT transaction_date, origin_country, destination_country,
         count(*) AS n, count(DISTINCT customer_sk) AS u,
         count(*) FILTER (WHERE alert) AS h,
         sum(amount_eur) AS vol, coalesce(sum(amount_eur) FILTER (WHERE alert), 0) AS fvol,
         count(*) FILTER (WHERE isnan(fraud_score)) AS nans,
         count(fraud_score) AS ns, sum(s9) AS s,
         count(processing_latency_ms) AS nl, sum(processing_latency_ms) AS sl,
         count(*) FILTER (WHERE kyc_verified) AS kyc
  FROM f GROUP BY ALL
)
SELECT transaction_date, origin_country, destination_country,
       CAST(n AS BIGINT) AS total_transactions, CAST(u AS BIGINT) AS unique_customers,
       CAST(h AS BIGINT) AS high_risk_count,
       ((20000 * h + n) // (2 * n)) / 100.0 AS fraud_rate_pct,
       CAST(vol AS DECIMAL(25,2)) AS total_volume_eur, CAST(fvol AS DECIMAL(25,2)) AS flagged_volume_eur,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE WHEN ns = 0 THEN NULL
            ELSE sign(s) * ((2 * abs(s) * 1000 + ns * 1000000000) // (2 * ns * 1000000000)) / 1000.0 END
         AS avg_fraud_score,
       CASE WHEN nl = 0 THEN NULL ELSE CAST(sign(sl) * ((2 * abs(sl) + nl) // (2 * nl)) AS DOUBLE) END AS avg_latency_ms,
       ((20000 * kyc + n) // (2 * n)) / 100.0 AS kyc_verified_pct
FROM g
WHERE n >= 10
ORDER BY transaction_date DESC, fraud_rate_pct DESC

-- Daily count, alerts and fraud rate per origin over the 31 days ending 2024-06-30 (UTC).
WITH g AS (
  SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS transaction_date, origin_country, count(*) AS n, count(*) FILTER (WHERE (fraud_score > 0.8 AND NOT isnan(fraud_score))) AS h
  FROM remit_fact WHERE CAST(timezone('UTC', ingestion_timestamp) AS DATE) >= DATE '2024-05-31' GROUP BY ALL
)
SELECT transaction_date, origin_country, CAST(n AS BIGINT) AS total_transactions,
       CAST(h AS BIGINT) AS high_risk_count, ((20000 * h + n) // (2 * n)) / 100.0 AS fraud_rate_pct
FROM g ORDER BY transaction_date DESC, fraud_rate_pct DESC

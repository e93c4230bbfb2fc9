-- Fraud rate (score >= 0.8) per residency and UTC hour on 2024-06-30.
SELECT c.residency_cd, CAST(hour(timezone('UTC', f.ingestion_timestamp)) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE f.fraud_score >= 0.8 AND NOT isnan(f.fraud_score)) AS BIGINT) AS flagged_transactions,
       CAST(count(*) FILTER (WHERE f.fraud_score >= 0.8 AND NOT isnan(f.fraud_score)) AS DOUBLE) / count(*) AS fraud_rate
FROM remit_fact f JOIN customer_versions c USING (customer_sk)
WHERE CAST(timezone('UTC', f.ingestion_timestamp) AS DATE) = DATE '2024-06-30'
GROUP BY ALL ORDER BY fraud_rate DESC

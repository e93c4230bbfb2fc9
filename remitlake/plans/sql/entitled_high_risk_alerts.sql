-- The review queue as analyst-br-01 may see it on 2024-06-30 23:59:59.999999 UTC.
WITH cand AS (
  SELECT * FROM (SELECT f.transaction_id, f.customer_sk, c.cpf_token, c.current_residency_cd, f.amount_eur, f.fraud_score,
         f.fraud_reason, f.ingestion_timestamp
  FROM remit_fact f JOIN customer_versions c ON c.customer_sk = f.customer_sk AND c.valid_to IS NULL
  WHERE f.fraud_score > 0.8 AND NOT isnan(f.fraud_score)
    AND CAST(timezone('UTC', f.ingestion_timestamp) AS DATE) = DATE '2024-06-30') x
  WHERE upper(trim(current_residency_cd)) IN (
    SELECT upper(trim(country_cd)) FROM access_grants
    WHERE principal = 'analyst-br-01' AND granted_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00' AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'))
), counted AS (
  SELECT cand.*, CAST((SELECT count(*) FROM remit_fact g WHERE g.customer_sk = cand.customer_sk
             AND g.ingestion_timestamp BETWEEN cand.ingestion_timestamp - INTERVAL 1 HOUR AND cand.ingestion_timestamp) AS BIGINT)
         AS tx_count_last_hour
  FROM cand
)
SELECT transaction_id, customer_sk, cpf_token, current_residency_cd, amount_eur, fraud_score, fraud_reason,
       tx_count_last_hour,
       CASE WHEN fraud_score > 0.95 THEN 'CRITICAL' WHEN fraud_score > 0.9 THEN 'HIGH' ELSE 'ELEVATED' END AS risk_level,
       CASE WHEN tx_count_last_hour > 10 THEN 'VELOCITY_ANOMALY' ELSE 'NORMAL' END AS velocity_flag,
       CASE WHEN amount_eur > 10000 THEN 'LARGE_AMOUNT' ELSE 'STANDARD' END AS amount_flag,
       ingestion_timestamp
FROM counted ORDER BY fraud_score DESC, ingestion_timestamp DESC, transaction_id ASC LIMIT 100

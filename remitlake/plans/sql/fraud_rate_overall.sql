-- Alerts over all stored transactions with an id.
SELECT CAST(count(transaction_id) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE transaction_id IS NOT NULL AND (fraud_score > 0.8 AND NOT isnan(fraud_score))) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE transaction_id IS NOT NULL AND (fraud_score > 0.8 AND NOT isnan(fraud_score))) AS DOUBLE) / nullif(count(transaction_id), 0) AS fraud_rate
FROM remit_fact

-- Per stored row: mean score over the previous 30 rows of the customer and rows in the last hour.
SELECT transaction_id, customer_sk, ingestion_timestamp, fraud_score,
       avg(fraud_score) OVER (PARTITION BY customer_sk ORDER BY ingestion_timestamp, transaction_sk
                              ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS avg_fraud_score_30d,
       CAST(count(*) OVER (PARTITION BY customer_sk ORDER BY ingestion_timestamp
                           RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS tx_count_last_hour
FROM remit_fact

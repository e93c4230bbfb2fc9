-- Stored rows with an id on 2024-06-30 over the expected 55,000, above 98%.
SELECT CAST(count(transaction_id) AS DOUBLE) / 55000 > 0.98 AS passes_check
FROM remit_fact WHERE CAST(timezone('UTC', ingestion_timestamp) AS DATE) = DATE '2024-06-30'

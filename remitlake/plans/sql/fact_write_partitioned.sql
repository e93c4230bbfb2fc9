-- The stored fact: every row whose date_sk is the yyyyMMdd of its UTC ingestion time.
SELECT * FROM remit_fact
WHERE date_sk = CAST(strftime(timezone('UTC', ingestion_timestamp), '%Y%m%d') AS BIGINT)

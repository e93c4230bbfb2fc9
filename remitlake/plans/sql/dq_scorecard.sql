-- Completeness, validity and freshness of the fact against the platform targets, as of 2024-06-30 23:59:59.999999 UTC.
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE transaction_sk IS NOT NULL AND customer_sk IS NOT NULL AND date_sk IS NOT NULL
                          AND tax_period_sk IS NOT NULL AND transaction_id IS NOT NULL AND amount_eur IS NOT NULL
                          AND amount_brl IS NOT NULL AND fx_rate IS NOT NULL) AS complete,
         count(*) FILTER (WHERE (fraud_score IS NULL OR (NOT isnan(fraud_score) AND fraud_score BETWEEN 0 AND 1))
                          AND amount_eur > 0) AS valid,
         max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00') AS latest
  FROM remit_fact
), m AS (
  SELECT 'completeness' AS metric, CAST(complete AS DOUBLE) / nullif(n, 0) AS value, 0.98::DOUBLE AS threshold FROM a
  UNION ALL SELECT 'validity', CAST(valid AS DOUBLE) / nullif(n, 0), 0.995::DOUBLE FROM a
  UNION ALL SELECT 'freshness_minutes',
        CAST(epoch_us(TIMESTAMPTZ '2024-06-30 23:59:59.999999+00') - epoch_us(latest) AS DOUBLE) / 60000000.0, 15.0::DOUBLE FROM a
)
SELECT metric, value, threshold,
       coalesce(CASE WHEN metric = 'freshness_minutes' THEN value < threshold ELSE value > threshold END, false) AS passed
FROM m

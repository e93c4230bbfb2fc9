-- Exact p99 latency of 2024-06-30 (UTC): smallest v with at least 99% of values <= v.
WITH c AS (
  SELECT processing_latency_ms AS v, count(*) AS c FROM remit_fact
  WHERE CAST(timezone('UTC', ingestion_timestamp) AS DATE) = DATE '2024-06-30' AND processing_latency_ms IS NOT NULL GROUP BY 1
), w AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM c)
SELECT CAST((SELECT min(v) FROM w WHERE cum * 100 >= n * 99) AS BIGINT) AS p99_latency_ms

-- Exact daily p50/p95/p99 latency from 2024-06-23 onward: smallest v with at least k% of values <= v.
WITH r AS (
  SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS d, processing_latency_ms AS v FROM remit_fact WHERE CAST(timezone('UTC', ingestion_timestamp) AS DATE) >= DATE '2024-06-23'
), c AS (
  SELECT d, v, count(*) AS c FROM r WHERE v IS NOT NULL GROUP BY d, v
), w AS (
  SELECT d, v, sum(c) OVER (PARTITION BY d ORDER BY v) AS cum, sum(c) OVER (PARTITION BY d) AS n FROM c
), p AS (
  SELECT d, min(v) FILTER (WHERE cum * 100 >= n * 50) AS p50, min(v) FILTER (WHERE cum * 100 >= n * 95) AS p95,
         min(v) FILTER (WHERE cum * 100 >= n * 99) AS p99
  FROM w GROUP BY d
), t AS (SELECT d, count(*) AS total FROM r GROUP BY d)
SELECT t.d AS query_date, CAST(p99 AS BIGINT) AS p99_latency_ms, CAST(p95 AS BIGINT) AS p95_latency_ms,
       CAST(p50 AS BIGINT) AS p50_latency_ms,
       CASE WHEN p99 < 1000 THEN '✅ SLA_MET' ELSE '❌ SLA_BREACH' END AS sla_status,
       CAST(total AS BIGINT) AS total_transactions
FROM t LEFT JOIN p USING (d) ORDER BY query_date DESC

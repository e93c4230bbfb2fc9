-- Weekend against weekday: days with rows, volume per day and alert rate.
WITH r AS (
  SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS d, amount_eur, (fraud_score > 0.8 AND NOT isnan(fraud_score)) AS alert FROM remit_fact
), t AS (
  SELECT CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         count(DISTINCT d) AS days, count(*) AS n, sum(amount_eur) AS vol, count(*) FILTER (WHERE alert) AS a
  FROM r GROUP BY 1
)
SELECT day_type, CAST(days AS BIGINT) AS days, CAST(n AS BIGINT) AS total_transactions,
       CAST(n AS DOUBLE) / days AS avg_daily_transactions, CAST(vol AS DECIMAL(25,2)) AS total_volume_eur,
       CAST(vol AS DOUBLE) / days AS avg_daily_volume_eur, CAST(a AS DOUBLE) / n AS alert_rate
FROM t

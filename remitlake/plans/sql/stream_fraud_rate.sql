-- Five-minute event-time windows; rows arriving after window end + 1 hour ignored. Per id each on-time copy replaces
-- the one before, unless that one's window was final by then.
WITH r AS (
  SELECT transaction_id, epoch_us(arrival_time) AS arrival, fraud_score,
         CAST(floor(epoch_us(event_time) / 300000000) * 300 AS BIGINT) AS s
  FROM remit_feed
), ok AS (
  SELECT transaction_id, {'arrival': arrival, 's': s, 'alert': coalesce(fraud_score > 0.8 AND NOT isnan(fraud_score), false)} AS c
  FROM r WHERE arrival <= (s + 3900) * 1000000
), l AS (
  SELECT list_reduce(list(c ORDER BY c), lambda a, b: CASE WHEN b.arrival > (a.s + 3900) * 1000000 THEN a ELSE b END) AS c
  FROM ok GROUP BY transaction_id
)
SELECT to_timestamp(c.s) AS window_start, to_timestamp(c.s) + INTERVAL 5 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE c.alert) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE c.alert) AS DOUBLE) / count(*) AS fraud_rate
FROM l GROUP BY c.s

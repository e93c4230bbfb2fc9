-- Quality rules per arrival day and source system of the raw feed, repeated deliveries counted.
WITH rows AS (
    SELECT CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date, source_system, transaction_id, fraud_score, amount_eur,
           customer_id, trim(customer_id) IN (SELECT customer_id FROM customer_versions) AS known
    FROM remit_feed),
counts AS (
    SELECT arrival_date, source_system, [
        {'rule': 'expect_transaction_id_not_null', 'total': count(*), 'failed': count(*) FILTER (WHERE transaction_id IS NULL), 'threshold': 1.0::DOUBLE},
        {'rule': 'expect_fraud_score_range', 'total': count(fraud_score),
         'failed': count(*) FILTER (WHERE isnan(fraud_score) OR fraud_score < 0 OR fraud_score > 1), 'threshold': 1.0::DOUBLE},
        {'rule': 'expect_amount_eur_positive', 'total': count(amount_eur), 'failed': count(*) FILTER (WHERE amount_eur <= 0), 'threshold': 0.999::DOUBLE},
        {'rule': 'expect_customer_id_known', 'total': count(customer_id),
         'failed': count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT known), 'threshold': 1.0::DOUBLE}] AS rules
    FROM rows GROUP BY arrival_date, source_system)
SELECT arrival_date, source_system, c.rule AS rule, c.total AS total, c.failed AS failed,
       CASE WHEN c.total > 0 THEN (c.total - c.failed)::DOUBLE / c.total END AS pass_rate, c.threshold AS threshold,
       coalesce((c.total - c.failed)::DOUBLE / nullif(c.total, 0) >= c.threshold, true) AS passed
FROM (SELECT arrival_date, source_system, unnest(rules) AS c FROM counts)

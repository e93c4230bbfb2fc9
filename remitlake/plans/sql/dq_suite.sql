-- The four fact rules, one row each.
SELECT 'expect_transaction_id_not_null' AS rule, t AS total, f AS failed, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END AS pass_rate, 1.0::DOUBLE AS threshold, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 1.0, true) AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS f FROM remit_fact)
UNION ALL
SELECT 'expect_fraud_score_range', t, f, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END, 1.0::DOUBLE, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 1.0, true)
FROM (SELECT CAST(count(fraud_score) AS BIGINT) AS t,
             CAST(count(*) FILTER (WHERE isnan(fraud_score) OR fraud_score < 0 OR fraud_score > 1) AS BIGINT) AS f
      FROM remit_fact)
UNION ALL
SELECT 'expect_amount_eur_positive', t, f, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END, 0.999::DOUBLE, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 0.999, true)
FROM (SELECT CAST(count(amount_eur) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE amount_eur <= 0) AS BIGINT) AS f FROM remit_fact)
UNION ALL
SELECT 'expect_customer_sk_foreign_key', t, f, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END, 1.0::DOUBLE, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 1.0, true)
FROM (SELECT CAST(count(*) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_versions c WHERE c.customer_sk = f.customer_sk)) AS BIGINT) AS f FROM remit_fact f WHERE f.customer_sk IS NOT NULL)

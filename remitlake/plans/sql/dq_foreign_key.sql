-- Every non-null customer_sk exists in the customer dimension.
SELECT 'expect_customer_sk_foreign_key' AS rule, t AS total, f AS failed, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END AS pass_rate, 1.0::DOUBLE AS threshold, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 1.0, true) AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_versions c WHERE c.customer_sk = f.customer_sk)) AS BIGINT) AS f FROM remit_fact f WHERE f.customer_sk IS NOT NULL)

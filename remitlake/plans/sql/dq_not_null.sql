-- transaction_id present in every row.
SELECT 'expect_transaction_id_not_null' AS rule, t AS total, f AS failed, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END AS pass_rate, 1.0::DOUBLE AS threshold, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 1.0, true) AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS f FROM remit_fact)

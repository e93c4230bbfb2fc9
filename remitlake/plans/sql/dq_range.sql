-- Non-null fraud scores within [0, 1]; NaN fails.
SELECT 'expect_fraud_score_range' AS rule, t AS total, f AS failed, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END AS pass_rate, 1.0::DOUBLE AS threshold, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 1.0, true) AS passed
FROM (SELECT CAST(count(fraud_score) AS BIGINT) AS t,
             CAST(count(*) FILTER (WHERE isnan(fraud_score) OR fraud_score < 0 OR fraud_score > 1) AS BIGINT) AS f
      FROM remit_fact)

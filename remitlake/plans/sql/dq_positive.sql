-- At least 99.9% of non-null EUR amounts strictly positive.
SELECT 'expect_amount_eur_positive' AS rule, t AS total, f AS failed, CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END AS pass_rate, 0.999::DOUBLE AS threshold, coalesce(CASE WHEN t > 0 THEN CAST(t - f AS DOUBLE) / t END >= 0.999, true) AS passed
FROM (SELECT CAST(count(amount_eur) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE amount_eur <= 0) AS BIGINT) AS f FROM remit_fact)

-- (withheld - expected) over all matched EUR amounts.
WITH a AS (
  SELECT CAST(sum(f.tax_withheld_eur - f.amount_eur * r.rate_pct) AS DECIMAL(32,6)) AS withheld_minus_expected,
         CAST(sum(f.amount_eur) AS DECIMAL(25,2)) AS total_amount_eur
  FROM remit_fact f JOIN tax_rates r USING (tax_period_sk)
)
SELECT withheld_minus_expected, total_amount_eur,
       CASE WHEN total_amount_eur = 0 THEN NULL
            ELSE CAST(withheld_minus_expected AS DOUBLE) / CAST(total_amount_eur AS DOUBLE) END AS leakage_pct
FROM a

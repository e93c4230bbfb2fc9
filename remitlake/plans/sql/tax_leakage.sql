-- Withheld against expected tax per calendar year, quarter (of date_sk) and residency, all time.
WITH g AS (
  SELECT CAST(f.date_sk // 10000 AS INTEGER) AS fiscal_year_ie,
         CAST(((f.date_sk // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
         c.residency_cd AS country,
         CAST(sum(f.tax_withheld_eur) AS DECIMAL(25,2)) AS total_tax_withheld,
         CAST(sum(f.amount_eur * r.rate_pct) AS DECIMAL(31,6)) AS expected_tax
  FROM remit_fact f JOIN customer_versions c USING (customer_sk) JOIN tax_rates r USING (tax_period_sk)
  GROUP BY ALL
)
SELECT *, CASE WHEN expected_tax = 0 OR total_tax_withheld IS NULL THEN NULL
               ELSE CAST(expected_tax - total_tax_withheld AS DOUBLE) / CAST(expected_tax AS DOUBLE) END AS leakage_pct
FROM g ORDER BY leakage_pct DESC NULLS LAST

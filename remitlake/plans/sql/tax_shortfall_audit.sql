-- Transactions of the second quarter of 2024 on which at least a cent too little tax was withheld.
SELECT f.transaction_sk, any_value(f.transaction_id) AS transaction_id, any_value(c.customer_id) AS customer_id, any_value(f.date_sk) AS date_sk,
       any_value(r.country_cd) AS tax_country, any_value(f.amount_eur) AS amount_eur, any_value(r.rate_pct) AS rate_pct,
       any_value(f.tax_withheld_eur) AS tax_withheld_eur, any_value(f.amount_eur * r.rate_pct) AS expected_tax_eur,
       any_value(f.amount_eur * r.rate_pct - coalesce(f.tax_withheld_eur, 0)) AS shortfall_eur
FROM remit_fact f JOIN customer_versions c USING (customer_sk) JOIN tax_rates r USING (tax_period_sk)
WHERE f.date_sk BETWEEN 20240401 AND 20240630 AND strftime(f.ingestion_timestamp AT TIME ZONE 'UTC', '%Y%m%d') = f.date_sk::VARCHAR
  AND f.amount_eur * r.rate_pct - coalesce(f.tax_withheld_eur, 0) >= 0.01
GROUP BY f.transaction_sk
ORDER BY shortfall_eur DESC

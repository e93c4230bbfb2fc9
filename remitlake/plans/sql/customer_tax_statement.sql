WITH once AS (
    SELECT transaction_sk, any_value(customer_sk) AS customer_sk, any_value(tax_period_sk) AS tax_period_sk,
           any_value(date_sk) AS date_sk, any_value(amount_eur) AS amount_eur, any_value(tax_withheld_eur) AS withheld
    FROM remit_fact GROUP BY transaction_sk
), per_country AS (
    SELECT v.customer_id, (date_sk // 10000)::INT AS fiscal_year, r.country_cd AS tax_country, count(*) AS transactions,
           sum(amount_eur) AS amount_eur, sum(coalesce(withheld, 0)) AS tax_withheld_eur,
           sum(amount_eur * rate_pct) AS expected_tax_eur
    FROM once JOIN customer_versions v USING (customer_sk) JOIN tax_rates r USING (tax_period_sk)
    GROUP BY ALL
)
SELECT *, expected_tax_eur - tax_withheld_eur AS balance_eur,
       count(*) OVER (PARTITION BY customer_id, fiscal_year) > 1 AS dual_taxed
FROM per_country

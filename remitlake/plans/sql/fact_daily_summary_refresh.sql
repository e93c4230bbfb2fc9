WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_time DESC) AS nth,
           min(arrival_time) OVER (PARTITION BY transaction_id) AS first_arrival
    FROM remit_feed
), keyed AS (
    SELECT c.*, v.customer_sk, row_number() OVER (PARTITION BY c.transaction_id ORDER BY v.valid_from DESC) AS version
    FROM copies c JOIN customer_versions v ON v.customer_id = trim(c.customer_id)
        AND v.valid_from <= c.event_time AND (v.valid_to IS NULL OR c.event_time < v.valid_to)
    WHERE nth = 1 AND upper(trim(origin_country)) IN ('IE', 'BR') AND amount_eur IS NOT NULL AND amount_brl IS NOT NULL
), added AS (
    SELECT strftime(first_arrival AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS date_sk,
           upper(trim(origin_country)) AS origin_country, upper(trim(destination_country)) AS destination_country,
           customer_sk, fraud_score, amount_eur, tax_withheld_eur
    FROM keyed WHERE version = 1
), fact AS (
    SELECT date_sk, origin_country, destination_country, customer_sk, fraud_score, amount_eur, tax_withheld_eur FROM remit_fact
    UNION ALL SELECT * FROM added
)
SELECT date_sk, origin_country, destination_country, count(*) AS transactions, count(DISTINCT customer_sk) AS unique_customers,
       count(*) FILTER (fraud_score > 0.8 AND NOT isnan(fraud_score)) AS alerts, sum(amount_eur) AS volume_eur,
       sum(tax_withheld_eur) AS tax_withheld_eur, date_sk IN (SELECT date_sk FROM added) AS refreshed
FROM fact GROUP BY ALL

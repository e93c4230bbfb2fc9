-- Customers who moved more than 10,000 EUR within 24 hours in transactions of at most that amount.
WITH single AS (
    SELECT transaction_sk, any_value(customer_sk) AS customer_sk, any_value(amount_eur) AS amount_eur, any_value(ingestion_timestamp) AS t
    FROM remit_fact WHERE amount_eur > 0 AND amount_eur <= 10000 AND ingestion_timestamp IS NOT NULL GROUP BY transaction_sk),
totals AS (
    SELECT c.customer_id, s.t, sum(s.amount_eur) OVER w AS total, min(s.t) OVER w AS first_t, count(*) OVER w AS n
    FROM single s JOIN customer_versions c USING (customer_sk)
    WINDOW w AS (PARTITION BY c.customer_id ORDER BY s.t RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW))
SELECT customer_id, CAST(max(total) AS DECIMAL(25,2)) AS peak_eur, arg_max(first_t, (total, -epoch_us(t))) AS peak_start,
       arg_max(t, (total, -epoch_us(t))) AS peak_end, arg_max(n, (total, -epoch_us(t))) AS peak_transactions, count(*) AS breaches
FROM totals WHERE total > 10000 GROUP BY customer_id

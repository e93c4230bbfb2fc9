-- Rates after the feed: per period the latest valid publication (ties: higher update_id), else the old row.
WITH k AS (
  SELECT upper(trim(country_cd)) AS c, tax_year, rate_pct, effective_date, published_at, update_id
  FROM rate_updates WHERE upper(trim(country_cd)) IN ('IE', 'BR') AND rate_pct IS NOT NULL
), w AS (
  SELECT CAST(tax_year * 10 + CASE c WHEN 'IE' THEN 1 ELSE 2 END AS BIGINT) AS tax_period_sk, c AS country_cd,
         rate_pct, effective_date,
         row_number() OVER (PARTITION BY tax_year * 10 + CASE c WHEN 'IE' THEN 1 ELSE 2 END
                            ORDER BY published_at DESC, update_id DESC) AS rn
  FROM k
)
SELECT tax_period_sk, country_cd, rate_pct, effective_date FROM w WHERE rn = 1
UNION ALL
SELECT tax_period_sk, country_cd, rate_pct, effective_date FROM tax_rates
WHERE tax_period_sk NOT IN (SELECT tax_period_sk FROM w)

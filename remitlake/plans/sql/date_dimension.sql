-- Calendar from 1 January of the fact's first UTC year to 31 December of its last; fiscal year = calendar year.
WITH s AS (SELECT min(year(timezone('UTC', ingestion_timestamp))) AS y0, max(year(timezone('UTC', ingestion_timestamp))) AS y1 FROM remit_fact),
d AS (SELECT CAST(unnest(generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM s)
SELECT CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS BIGINT) AS date_sk,
       calendar_date, CAST(year(calendar_date) AS INTEGER) AS fiscal_year_ie,
       CAST((month(calendar_date) - 1) // 3 + 1 AS INTEGER) AS quarter
FROM d

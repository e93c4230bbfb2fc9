-- Each stored row's version key against the version valid at its ingestion time (half-open, latest valid_from).
WITH f AS (
  SELECT row_number() OVER () AS rid, f.transaction_id, f.customer_sk, f.ingestion_timestamp, c.customer_id
  FROM remit_fact f LEFT JOIN customer_versions c USING (customer_sk)
), m AS (
  SELECT f.rid, arg_max(v.customer_sk, [epoch_us(v.valid_from), v.customer_sk]) AS vsk
  FROM f JOIN customer_versions v ON v.customer_id = f.customer_id AND v.valid_from <= f.ingestion_timestamp
       AND (v.valid_to IS NULL OR f.ingestion_timestamp < v.valid_to)
  GROUP BY f.rid
)
SELECT transaction_id, customer_sk, customer_id, vsk AS valid_customer_sk,
       (vsk IS NULL OR vsk <> customer_sk) AS key_changed
FROM f LEFT JOIN m USING (rid)

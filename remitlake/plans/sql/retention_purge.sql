-- Versions kept after retention: current, or closed no earlier than two years before 2024-06-30 23:59:59.999999 UTC.
SELECT customer_sk, customer_id, cpf_token, pps_token, residency_cd, current_residency_cd, valid_from, valid_to FROM customer_versions
WHERE valid_to IS NULL OR valid_to >= TIMESTAMPTZ '2022-06-30 23:59:59.999999+00'

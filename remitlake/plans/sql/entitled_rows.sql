-- Versions whose residency is granted to analyst-ie-01 at 2024-06-30 23:59:59.999999 UTC.
SELECT customer_sk, customer_id, cpf_token, pps_token, residency_cd, current_residency_cd, valid_from, valid_to FROM customer_versions c
WHERE upper(trim(c.residency_cd)) IN (
  SELECT upper(trim(country_cd)) FROM access_grants
  WHERE principal = 'analyst-ie-01' AND granted_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'
    AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'))

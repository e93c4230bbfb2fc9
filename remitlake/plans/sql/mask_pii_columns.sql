-- Tokens masked to their last four characters.
SELECT customer_sk, customer_id,
       CASE WHEN length(cpf_token) > 4 THEN repeat('*', length(cpf_token) - 4) || right(cpf_token, 4) ELSE cpf_token END AS cpf_token,
       CASE WHEN length(pps_token) > 4 THEN repeat('*', length(pps_token) - 4) || right(pps_token, 4) ELSE pps_token END AS pps_token,
       residency_cd, current_residency_cd, valid_from, valid_to
FROM customer_versions

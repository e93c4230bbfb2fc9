-- Versions of customers named by no erasure request.
SELECT customer_sk, customer_id, cpf_token, pps_token, residency_cd, current_residency_cd, valid_from, valid_to FROM customer_versions
WHERE customer_id NOT IN (SELECT upper(trim(customer_id)) FROM erasure_requests WHERE customer_id IS NOT NULL)

-- Child rows whose parent is missing, per link of the claim chain.
SELECT 'contracts.claim_id' AS link, count(*) AS child_rows, count(*) FILTER (WHERE claim_id NOT IN (SELECT claim_id FROM claims) OR claim_id IS NULL) AS orphan_rows FROM contracts
UNION ALL SELECT 'components.customer_contract_id', count(*), count(*) FILTER (WHERE customer_contract_id NOT IN (SELECT customer_contract_id FROM contracts) OR customer_contract_id IS NULL) FROM components
UNION ALL SELECT 'dashboard.component_id', count(*), count(*) FILTER (WHERE component_id NOT IN (SELECT component_id FROM components) OR component_id IS NULL) FROM dashboard
UNION ALL SELECT 'payments.component_id', count(*), count(*) FILTER (WHERE component_id NOT IN (SELECT component_id FROM components) OR component_id IS NULL) FROM payments
UNION ALL SELECT 'medical_decisions.component_id', count(*), count(*) FILTER (WHERE component_id NOT IN (SELECT component_id FROM components) OR component_id IS NULL) FROM medical_decisions

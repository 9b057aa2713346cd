-- Every opinion linked to its component, contract, claim and dashboard rows.
WITH lineage AS (
    SELECT m.medical_decision_id, m.component_id, m.medical_opinion_date, m.opinion_user_code, m.medical_decision,
           c.registration_user_code, c.customer_contract_id, k.claim_id,
           d.business_line, d.claim_no, d.contract_no, d.contract_type, d.agreement_type, d.claim_type,
           d.claim_status, d.component_status, d.component_registrar
    FROM medical_decisions m
    JOIN components c ON c.component_id = m.component_id
    JOIN contracts k ON k.customer_contract_id = c.customer_contract_id
    JOIN dashboard d ON d.component_id = c.component_id
    WHERE k.claim_id IN (SELECT claim_id FROM claims)
)
SELECT medical_decision_id, component_id, medical_opinion_date, opinion_user_code, medical_decision, registration_user_code, customer_contract_id, claim_id, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status FROM lineage

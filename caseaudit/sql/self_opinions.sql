-- Opinions given by the component's own registrar, per author and month.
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
SELECT upper(rtrim(opinion_user_code)) AS employee,
       CAST(year(medical_opinion_date) * 100 + month(medical_opinion_date) AS INTEGER) AS audit_month,
       count(DISTINCT medical_decision_id) AS opinions
FROM lineage
WHERE medical_opinion_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' AND upper(rtrim(opinion_user_code)) = upper(rtrim(registration_user_code))
GROUP BY 1, 2

-- Top-up pool of regular employees: the four payment and refusal pools, repeats kept.
WITH roster AS (
    SELECT upper(rtrim(corporate_key)) AS employee,
           CASE WHEN bool_or(coalesce(lower(trim(role)) = 'medical', false)) THEN 'medical' ELSE 'regular' END AS role
    FROM staff
    WHERE in_audit AND corporate_key IS NOT NULL
    GROUP BY 1
),
pay AS (
    SELECT *, upper(rtrim(payment_registrar)) AS reg, upper(rtrim(payment_approver)) AS appr
    FROM payments
    WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
      AND upper(rtrim(payment_status)) = 'PAID' AND upper(rtrim(component_status)) = 'PAIDOUT'
),
fast_track AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month, reg AS employee,
           'fast_track' AS category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount,
           component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id,
           CAST(NULL AS BIGINT) AS medical_decision_id
    FROM pay
    WHERE reg = appr AND payout_amount <= 10000.00 AND reg IN (SELECT employee FROM roster)
),
second_hand AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month, reg AS employee,
           'second_hand' AS category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount,
           component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id,
           CAST(NULL AS BIGINT) AS medical_decision_id
    FROM pay
    WHERE reg <> appr AND payout_amount > 10000.00 AND reg IN (SELECT employee FROM roster)
),
approval AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month, appr AS employee,
           'approval' AS category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount,
           component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id,
           CAST(NULL AS BIGINT) AS medical_decision_id
    FROM pay
    WHERE reg <> appr AND payout_amount > 10000.00 AND appr IN (SELECT employee FROM roster)
),
refusal AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month,
           upper(rtrim(component_registrar)) AS employee, 'refusal' AS category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status,
           '' AS payment_status, CAST(NULL AS DECIMAL(18,2)) AS request_amount, component_registrar, decided_by,
           '' AS payment_registrar, '' AS payment_approver, CAST(NULL AS BIGINT) AS payment_request_id, component_id,
           CAST(NULL AS BIGINT) AS medical_decision_id
    FROM dashboard
    WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' AND upper(rtrim(component_status)) = 'REFUSED'
      AND upper(rtrim(component_registrar)) IN (SELECT employee FROM roster)
),
lineage AS (
    SELECT m.medical_decision_id, m.component_id, m.medical_opinion_date, m.opinion_user_code, m.medical_decision,
           c.registration_user_code, c.customer_contract_id, k.claim_id,
           d.business_line, d.claim_no, d.contract_no, d.contract_type, d.agreement_type, d.claim_type,
           d.claim_status, d.component_status, d.component_registrar
    FROM medical_decisions m
    JOIN components c ON c.component_id = m.component_id
    JOIN contracts k ON k.customer_contract_id = c.customer_contract_id
    JOIN dashboard d ON d.component_id = c.component_id
    WHERE k.claim_id IN (SELECT claim_id FROM claims)
),
medical AS (
    SELECT CAST(year(medical_opinion_date) * 100 + month(medical_opinion_date) AS INTEGER) AS audit_month,
           upper(rtrim(opinion_user_code)) AS employee, 'medical' AS category,
           CAST(year(medical_opinion_date) * 100 + month(medical_opinion_date) AS INTEGER) AS decision_month,
           business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, '' AS payment_status, CAST(NULL AS DECIMAL(18,2)) AS request_amount, component_registrar,
           opinion_user_code AS decided_by, CAST(NULL AS VARCHAR) AS payment_registrar,
           CAST(NULL AS VARCHAR) AS payment_approver, CAST(NULL AS BIGINT) AS payment_request_id, component_id,
           medical_decision_id
    FROM lineage
    WHERE medical_opinion_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
      AND upper(rtrim(opinion_user_code)) <> upper(rtrim(registration_user_code))
      AND upper(rtrim(opinion_user_code)) IN (SELECT employee FROM roster)
)
SELECT audit_month, employee, category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount, component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id, medical_decision_id FROM approval UNION ALL SELECT audit_month, employee, category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount, component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id, medical_decision_id FROM second_hand UNION ALL SELECT audit_month, employee, category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount, component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id, medical_decision_id FROM fast_track UNION ALL SELECT audit_month, employee, category, decision_month, business_line, claim_no, contract_no, contract_type, agreement_type, claim_type, claim_status, component_status, payment_status, request_amount, component_registrar, decided_by, payment_registrar, payment_approver, payment_request_id, component_id, medical_decision_id FROM refusal

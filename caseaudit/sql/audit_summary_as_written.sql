-- The summary as the historic procedure records it (phantom and misfiled top-ups).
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
),
candidates AS (SELECT * FROM fast_track UNION ALL SELECT * FROM refusal UNION ALL SELECT * FROM second_hand UNION ALL SELECT * FROM approval UNION ALL SELECT * FROM medical),
months AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS audit_month FROM range(DATE '2018-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(d)),
grid AS (SELECT m.audit_month, r.employee, r.role FROM roster r, months m),
sizes AS (
    SELECT g.audit_month, g.employee, g.role,
           count(c.category) FILTER (WHERE c.category = 'fast_track') AS n_f,
           count(c.category) FILTER (WHERE c.category = 'refusal') AS n_r,
           count(c.category) FILTER (WHERE c.category = 'second_hand') AS n_s,
           count(c.category) FILTER (WHERE c.category = 'approval') AS n_a,
           count(c.category) FILTER (WHERE c.category = 'medical') AS n_m,
           count(DISTINCT c.claim_type) + max(CASE WHEN c.category IS NOT NULL AND c.claim_type IS NULL THEN 1 ELSE 0 END) AS claim_types
    FROM grid g LEFT JOIN candidates c ON c.audit_month = g.audit_month AND c.employee = g.employee
    GROUP BY 1, 2, 3
),
q1 AS (
    SELECT *, least(2, n_f) AS f,
           CASE WHEN role = 'medical' THEN least(1, n_r) ELSE least(2, n_r) END AS r,
           CASE WHEN role = 'medical' THEN 0 ELSE least(1, n_s) END AS s,
           CASE WHEN role = 'medical' THEN least(2, n_m) ELSE 0 END AS m,
           CASE WHEN role = 'medical' THEN n_f + n_r + n_s + n_a + n_m ELSE n_f + n_r + n_s + n_a END AS u
    FROM sizes
),
q2 AS (SELECT *, CASE WHEN role = 'medical' THEN 0 ELSE least(5 - f - r - s, n_a) END AS a FROM q1),
quotas AS (SELECT *, f + r + s + a + m AS drawn, 5 - (f + r + s + a + m) AS gap FROM q2)
SELECT audit_month, employee, f AS fast_track, r AS refusal, s AS second_hand,
       CASE WHEN role = 'medical' AND gap > 0 THEN least(gap, u) ELSE a END AS approval, m AS medical,
       CASE WHEN role = 'regular' AND gap > 0 THEN 1 ELSE 0 END AS top_up,
       f + r + s + m + CASE WHEN role = 'medical' AND gap > 0 THEN least(gap, u) ELSE a END
         + CASE WHEN role = 'regular' AND gap > 0 THEN 1 ELSE 0 END AS total
FROM quotas

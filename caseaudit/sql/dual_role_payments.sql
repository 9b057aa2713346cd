-- Two-person payouts that are candidates both for their registrar and their approver.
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
both_pools AS (
    SELECT s.audit_month, s.payment_request_id
    FROM (SELECT DISTINCT audit_month, payment_request_id FROM second_hand) s
    JOIN (SELECT DISTINCT audit_month, payment_request_id FROM approval) a USING (audit_month, payment_request_id)
),
payouts AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month, payment_request_id,
           max(payout_amount) AS payout_amount
    FROM pay WHERE reg <> appr AND payout_amount > 10000.00
      AND reg IN (SELECT employee FROM roster) AND appr IN (SELECT employee FROM roster)
    GROUP BY 1, 2
)
SELECT b.audit_month, count(*) AS payments, CAST(sum(p.payout_amount) AS DECIMAL(38,2)) AS payout_sum
FROM both_pools b JOIN payouts p USING (audit_month, payment_request_id)
GROUP BY 1

-- Monthly claims activity of every audited employee.
WITH roster AS (
    SELECT upper(rtrim(corporate_key)) AS employee,
           CASE WHEN bool_or(coalesce(lower(trim(role)) = 'medical', false)) THEN 'medical' ELSE 'regular' END AS role
    FROM staff
    WHERE in_audit AND corporate_key IS NOT NULL
    GROUP BY 1
),
months AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS audit_month FROM range(DATE '2018-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(d)),
grid AS (SELECT m.audit_month, r.employee, r.role FROM roster r, months m),
p AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month,
           upper(rtrim(payment_registrar)) AS reg, upper(rtrim(payment_approver)) AS appr, payment_request_id
    FROM payments WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
),
reg AS (SELECT audit_month, reg AS employee, count(DISTINCT payment_request_id) AS n FROM p WHERE reg IS NOT NULL GROUP BY 1, 2),
appr AS (SELECT audit_month, appr AS employee, count(DISTINCT payment_request_id) AS n FROM p WHERE appr IS NOT NULL GROUP BY 1, 2),
self AS (SELECT audit_month, reg AS employee, count(DISTINCT payment_request_id) AS n FROM p WHERE reg = appr GROUP BY 1, 2),
ref AS (
    SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month,
           upper(rtrim(component_registrar)) AS employee, count(*) AS n
    FROM dashboard WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' AND upper(rtrim(component_status)) = 'REFUSED' GROUP BY 1, 2
),
op AS (
    SELECT CAST(year(medical_opinion_date) * 100 + month(medical_opinion_date) AS INTEGER) AS audit_month,
           upper(rtrim(opinion_user_code)) AS employee, count(DISTINCT medical_decision_id) AS n
    FROM medical_decisions WHERE medical_opinion_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' GROUP BY 1, 2
)
SELECT g.audit_month, g.employee, coalesce(reg.n, 0) AS registered, coalesce(appr.n, 0) AS approved,
       coalesce(self.n, 0) AS self_approved, coalesce(ref.n, 0) AS refused, coalesce(op.n, 0) AS opinions
FROM grid g
LEFT JOIN reg USING (audit_month, employee) LEFT JOIN appr USING (audit_month, employee)
LEFT JOIN self USING (audit_month, employee) LEFT JOIN ref USING (audit_month, employee)
LEFT JOIN op USING (audit_month, employee)

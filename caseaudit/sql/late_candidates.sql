-- Candidates that arrived after their month was drawn.
WITH roster AS (
    SELECT upper(rtrim(corporate_key)) AS employee,
           CASE WHEN bool_or(coalesce(lower(trim(role)) = 'medical', false)) THEN 'medical' ELSE 'regular' END AS role
    FROM staff
    WHERE in_audit AND corporate_key IS NOT NULL
    GROUP BY 1
),
p AS (
    SELECT *, upper(rtrim(payment_registrar)) AS reg, upper(rtrim(payment_approver)) AS appr,
           CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month
    FROM payments
    WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
      AND upper(rtrim(payment_status)) = 'PAID' AND upper(rtrim(component_status)) = 'PAIDOUT'
),
cands AS (
    SELECT audit_month, reg AS employee, 'fast_track' AS stage, loaded_at AS arrived, decision_date FROM p WHERE reg = appr AND payout_amount <= 10000.00
    UNION ALL SELECT audit_month, reg, 'second_hand', loaded_at, decision_date FROM p WHERE reg <> appr AND payout_amount > 10000.00
    UNION ALL SELECT audit_month, appr, 'approval', loaded_at, decision_date FROM p WHERE reg <> appr AND payout_amount > 10000.00
    UNION ALL SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER), upper(rtrim(component_registrar)), 'refusal', refreshed_at, decision_date
        FROM dashboard WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' AND upper(rtrim(component_status)) = 'REFUSED'
)
SELECT audit_month, employee, stage,
       count(*) FILTER (WHERE arrived >= CAST(date_trunc('month', decision_date) + INTERVAL 1 MONTH AS TIMESTAMP)) AS late,
       count(*) AS total
FROM cands WHERE employee IN (SELECT employee FROM roster)
GROUP BY 1, 2, 3 HAVING late > 0

-- Input defects per table and check.
SELECT 'payments' AS table_name, 'null_decision_date' AS "check", count(*) FILTER (WHERE decision_date IS NULL) AS rows FROM payments
UNION ALL SELECT 'payments', 'month_mismatch', count(*) FILTER (WHERE decision_date IS NOT NULL AND (decision_month IS NULL OR decision_month <> year(decision_date) * 100 + month(decision_date))) FROM payments
UNION ALL SELECT 'payments', 'null_payout', count(*) FILTER (WHERE payout_amount IS NULL) FROM payments
UNION ALL SELECT 'payments', 'null_registrar', count(*) FILTER (WHERE payment_registrar IS NULL) FROM payments
UNION ALL SELECT 'payments', 'null_approver', count(*) FILTER (WHERE payment_approver IS NULL) FROM payments
UNION ALL SELECT 'payments', 'noncanonical_code', count(*) FILTER (WHERE coalesce(payment_registrar <> upper(rtrim(payment_registrar)), false) OR coalesce(payment_approver <> upper(rtrim(payment_approver)), false)) FROM payments
UNION ALL SELECT 'dashboard', 'null_decision_date', count(*) FILTER (WHERE decision_date IS NULL) FROM dashboard
UNION ALL SELECT 'dashboard', 'null_registrar', count(*) FILTER (WHERE component_registrar IS NULL) FROM dashboard
UNION ALL SELECT 'medical_decisions', 'null_author', count(*) FILTER (WHERE opinion_user_code IS NULL) FROM medical_decisions
UNION ALL SELECT 'medical_decisions', 'null_verdict', count(*) FILTER (WHERE medical_decision IS NULL) FROM medical_decisions
UNION ALL SELECT 'staff', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT upper(corporate_key) AS k, count(*) AS n FROM staff GROUP BY 1 HAVING count(*) > 1)

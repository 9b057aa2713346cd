-- Paid payouts in the period that no payment pool takes, by month and reason.
WITH pay AS (
    SELECT *, upper(rtrim(payment_registrar)) AS reg, upper(rtrim(payment_approver)) AS appr
    FROM payments
    WHERE decision_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
      AND upper(rtrim(payment_status)) = 'PAID' AND upper(rtrim(component_status)) = 'PAIDOUT'
)
SELECT CAST(year(decision_date) * 100 + month(decision_date) AS INTEGER) AS audit_month, reason,
       count(*) AS rows, CAST(coalesce(sum(payout_amount), 0) AS DECIMAL(38,2)) AS payout_sum
FROM (
    SELECT *, CASE WHEN reg IS NULL OR appr IS NULL OR payout_amount IS NULL THEN 'incomplete'
                   WHEN reg = appr AND payout_amount > 10000.00 THEN 'self_approved_above_threshold'
                   WHEN reg <> appr AND payout_amount <= 10000.00 THEN 'two_person_up_to_threshold' END AS reason
    FROM pay
) WHERE reason IS NOT NULL
GROUP BY 1, 2

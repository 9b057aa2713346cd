with alone as (
  select upper(rtrim(payment_registrar)) as employee, claim_no, payment_request_id, payout_amount, decision_date
  from payments
  where upper(rtrim(payment_status)) = 'PAID' and upper(rtrim(component_status)) = 'PAIDOUT'
    and upper(rtrim(payment_registrar)) = upper(rtrim(payment_approver)) and payout_amount <= 10000.00
), once as (
  select employee, claim_no, payment_request_id, max(payout_amount) as payout from alone group by all
)
select employee, claim_no, count(*) as payouts, sum(payout) as payout_sum,
       (select min(decision_date) from alone a where a.employee = o.employee and a.claim_no = o.claim_no) as first_date,
       (select max(decision_date) from alone a where a.employee = o.employee and a.claim_no = o.claim_no) as last_date
from once o group by employee, claim_no having sum(payout) > 10000.00

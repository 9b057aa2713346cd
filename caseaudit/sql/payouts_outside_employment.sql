with named as (
  select payment_request_id, 'registrar' as part, upper(rtrim(payment_registrar)) as employee, decision_date, payout_amount, payment_status, component_status from payments
  union all
  select payment_request_id, 'approver', upper(rtrim(payment_approver)), decision_date, payout_amount, payment_status, component_status from payments
), people as (
  select upper(rtrim(corporate_key)) as employee, hired_on, left_on from staff
)
select distinct payment_request_id, part, employee, decision_date, payout_amount,
  case when not exists (select 1 from people p where p.employee = n.employee) then 'unknown'
       when not exists (select 1 from people p where p.employee = n.employee and p.hired_on <= n.decision_date) then 'not_hired'
       else 'left' end as reason
from named n
where employee is not null and decision_date is not null
  and upper(rtrim(payment_status)) = 'PAID' and upper(rtrim(component_status)) = 'PAIDOUT'
  and not exists (
    select 1 from people p
    where p.employee = n.employee and p.hired_on <= n.decision_date and (p.left_on is null or p.left_on >= n.decision_date))

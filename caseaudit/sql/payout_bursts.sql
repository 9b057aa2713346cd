with requests as (
  select claim_no, payment_request_id, max(payout_amount) as payout, min(decision_date) as day,
         list(distinct upper(rtrim(payment_registrar))) as registrars
  from payments
  where upper(rtrim(payment_status)) = 'PAID' and upper(rtrim(component_status)) = 'PAIDOUT'
    and upper(rtrim(payment_registrar)) = upper(rtrim(payment_approver)) and payout_amount <= 10000.00
  group by all having min(decision_date) is not null
), begun as (
  select *, coalesce(day - lag(day) over (partition by claim_no order by day, payment_request_id) > 14, true) as is_first
  from requests
), numbered as (
  select *, sum(is_first::int) over (partition by claim_no order by day, payment_request_id rows unbounded preceding) as burst
  from begun
)
select claim_no, min(day) as first_date, max(day) as last_date, count(*) as payouts,
       len(list_distinct(flatten(list(registrars)))) as employees, sum(payout) as payout_sum
from numbered group by claim_no, burst having sum(payout) > 10000.00

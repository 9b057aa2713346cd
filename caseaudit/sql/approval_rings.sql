with recursive requests as (
  select claim_no, upper(rtrim(payment_registrar)) as reg, upper(rtrim(payment_approver)) as app, payment_request_id
  from payments where upper(rtrim(payment_registrar)) <> upper(rtrim(payment_approver))
), reach as (
  select claim_no, reg as a, app as b from requests
  union
  select r.claim_no, r.a, q.app from reach r join requests q on q.claim_no = r.claim_no and q.reg = r.b
), members as (
  select x.claim_no, x.a as employee, min(x.b) as ring, count(*) as members
  from reach x join reach y on y.claim_no = x.claim_no and y.a = x.b and y.b = x.a
  group by x.claim_no, x.a
), inside as (
  select q.*, m.ring from requests q
  join members m on m.claim_no = q.claim_no and m.employee = q.reg
  join members n on n.claim_no = q.claim_no and n.employee = q.app and n.ring = m.ring
)
select claim_no, ring, employee, members,
       (select count(distinct payment_request_id) from inside i where i.claim_no = m.claim_no and i.reg = m.employee) as registered,
       (select count(distinct payment_request_id) from inside i where i.claim_no = m.claim_no and i.app = m.employee) as approved
from members m

select distinct p.payment_request_id, p.component_id, p.decision_date, p.payout_amount, p.payment_registrar,
       p.payment_approver, m.medical_decision_id, m.medical_opinion_date, m.opinion_user_code
from payments p
join medical_decisions m on m.component_id = p.component_id and m.medical_opinion_date <= p.decision_date
where upper(rtrim(p.payment_status)) = 'PAID' and upper(rtrim(p.component_status)) = 'PAIDOUT'
  and upper(rtrim(m.medical_decision)) = 'FALSE'
  and not exists (
    select 1 from medical_decisions n
    where n.component_id = p.component_id and n.medical_decision is not null and n.medical_opinion_date <= p.decision_date
      and (n.medical_opinion_date > m.medical_opinion_date
           or (n.medical_opinion_date = m.medical_opinion_date and n.medical_decision_id > m.medical_decision_id)))

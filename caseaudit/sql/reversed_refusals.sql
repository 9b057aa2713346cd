with decided as (
  select component_id, upper(rtrim(component_status)) as status, decision_date as day, upper(rtrim(decided_by)) as who
  from dashboard where decision_date is not null
), reversed as (
  select r.component_id, max(r.day) as refused_on
  from decided r join decided p on p.component_id = r.component_id and p.day > r.day
  where r.status = 'REFUSED' and p.status = 'PAIDOUT'
  group by r.component_id
)
select component_id, refused_on,
  (select min(who) from decided d where d.component_id = r.component_id and d.status = 'REFUSED' and d.day = r.refused_on) as refused_by,
  (select min(day) from decided d where d.component_id = r.component_id and d.status = 'PAIDOUT' and d.day > r.refused_on) as paid_on
from reversed r

with latest as (
  select component_id, component_status from dashboard d
  where refreshed_at = (select max(refreshed_at) from dashboard e where e.component_id = d.component_id)
)
select component_id, component_status, registration_user_code,
       case when component_id in (select component_id from latest where component_id is not null) then 'differs' else 'missing' end as finding
from components c
where not exists (
  select 1 from latest l
  where l.component_id = c.component_id and upper(rtrim(l.component_status)) = upper(rtrim(c.component_status)))

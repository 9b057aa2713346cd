with decided as (
  select component_id, min(decision_date) as decided_on from dashboard group by component_id
), fridays as (
  select cast(unnest(generate_series(date '2018-01-05', date '2019-12-27', interval 7 day)) as date) as report_date
)
select report_date, upper(rtrim(registration_user_code)) as employee,
  case when date_diff('day', cast(registered_at as date), report_date) <= 30 then 'open up to 30 days'
       when date_diff('day', cast(registered_at as date), report_date) <= 90 then 'open 31-90 days'
       else 'open over 90 days' end as aspect,
  count(*) as volume, 'open' as category
from components c join decided d on d.component_id = c.component_id
join fridays on cast(registered_at as date) <= report_date and (decided_on is null or decided_on > report_date)
where registration_user_code is not null
group by all

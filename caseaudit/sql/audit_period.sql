-- Each audit run's period: the calendar month before its latest start.
SELECT run_id, as_of,
       CAST(date_trunc('month', as_of - INTERVAL 1 MONTH) AS DATE) AS period_start,
       CAST(last_day(as_of - INTERVAL 1 MONTH) AS DATE) AS period_end,
       CAST(year(as_of - INTERVAL 1 MONTH) * 100 + month(as_of - INTERVAL 1 MONTH) AS INTEGER) AS audit_month
FROM (
    SELECT run_id, CAST(max(event_time) AS DATE) AS as_of
    FROM procedure_log WHERE procedure_name = 'reports.audit_sample_monthly' AND event = 'start'
    GROUP BY run_id
)

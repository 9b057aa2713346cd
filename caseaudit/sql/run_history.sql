-- One row per run folded from the appended log events.
SELECT run_id, max(procedure_name) AS procedure_name,
       max(event_time) FILTER (WHERE event = 'start') AS start_time,
       max(event_time) FILTER (WHERE event = 'middle') AS middle_time,
       max(event_time) FILTER (WHERE event = 'end') AS end_time,
       max(event_time) FILTER (WHERE event = 'error') AS error_time,
       arg_max(error_number, (event_time, log_event_id)) FILTER (WHERE event = 'error') AS error_number,
       arg_max(error_severity, (event_time, log_event_id)) FILTER (WHERE event = 'error') AS error_severity,
       arg_max(error_state, (event_time, log_event_id)) FILTER (WHERE event = 'error') AS error_state,
       arg_max(error_procedure, (event_time, log_event_id)) FILTER (WHERE event = 'error') AS error_procedure,
       arg_max(error_line, (event_time, log_event_id)) FILTER (WHERE event = 'error') AS error_line,
       arg_max(error_message, (event_time, log_event_id)) FILTER (WHERE event = 'error') AS error_message,
       CASE WHEN count(*) FILTER (WHERE event = 'error') > 0 THEN 'failed'
            WHEN count(*) FILTER (WHERE event = 'end') > 0 THEN 'succeeded' ELSE 'stopped' END AS status
FROM procedure_log GROUP BY run_id

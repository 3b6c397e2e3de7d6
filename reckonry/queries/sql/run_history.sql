SELECT run_id,
       (SELECT arg_min(event_at, event_no) FROM run_events WHERE run_id = event.run_id AND status = 'running')
           AS started_at,
       if(status IN ('success', 'failed'), event_at, NULL) AS finished_at,
       status, orders_loaded, payments_loaded, issues_exported, error_message
FROM run_events AS event
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_no DESC) = 1

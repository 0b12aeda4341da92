SELECT requestid, request_time, request_time::DATE + INTERVAL '27 hours 1 second' AS due_time,
       delivered_at <= due_time AS is_on_time
FROM requests WHERE request_time IS NOT NULL

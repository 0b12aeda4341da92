SELECT requestid, request_time, delivered_at, request_time::DATE::TIMESTAMP AS interval_start,
       interval_start + INTERVAL 1 DAY AS interval_end
FROM requests WHERE request_time IS NOT NULL

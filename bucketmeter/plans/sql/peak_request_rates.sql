SELECT *
FROM (SELECT workspace, request_time AS peak_time, count(*) OVER last_minute AS peak_requests,
             (sum(bytes) OVER last_minute)::BIGINT AS peak_bytes,
             count(if(httpstatus = '503', 1, NULL)) OVER last_minute AS throttled
      FROM owned_requests WHERE request_time IS NOT NULL
      WINDOW last_minute AS (PARTITION BY workspace ORDER BY request_time RANGE INTERVAL 59 SECOND PRECEDING))
QUALIFY row_number() OVER (PARTITION BY workspace ORDER BY peak_requests DESC, peak_time) = 1

WITH moments AS (
    SELECT *, request_time - lag(request_time) OVER (PARTITION BY workspace, remoteip ORDER BY request_time) AS pause
    FROM (SELECT DISTINCT workspace, remoteip, request_time FROM owned_requests WHERE is_direct)
),
numbered AS (
    SELECT *, sum(if(pause > INTERVAL 1800 SECOND, 1, 0))
                  OVER (PARTITION BY workspace, remoteip ORDER BY request_time) AS session_number
    FROM moments
)
SELECT workspace, remoteip, min(request_time) AS session_start, max(request_time) AS session_end,
       count(*) AS requests, sum(bytes)::BIGINT AS bytes, count(DISTINCT key) AS distinct_keys
FROM owned_requests JOIN numbered USING (workspace, remoteip, request_time)
GROUP BY workspace, remoteip, session_number

SELECT bucket, request_time AS last_seen,
       lead(request_time) OVER (PARTITION BY bucket ORDER BY request_time) AS next_seen,
       date_diff('second', last_seen, next_seen) AS silent_seconds
FROM requests WHERE bucket IS NOT NULL AND request_time IS NOT NULL QUALIFY silent_seconds > 1800

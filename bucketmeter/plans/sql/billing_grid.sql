SELECT workspace, 'tenant-store' AS bucket_name, interval_start, interval_start + INTERVAL 12 HOUR AS interval_end,
       interval_end + INTERVAL '3 hours 1 second' AS due_time
FROM workspaces, range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-02', INTERVAL 12 HOUR) AS grid(interval_start)
WHERE interval_end < TIMESTAMP '2025-04-01 03:00:00' - INTERVAL 3 HOUR

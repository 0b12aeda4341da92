SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end
FROM (SELECT unnest(range(date_trunc('hour', min(request_time)), max(delivered_at), INTERVAL 1 HOUR)) AS interval_start,
             max(delivered_at) AS clock
      FROM requests WHERE request_time IS NOT NULL)
WHERE interval_end < clock - INTERVAL 3 HOUR

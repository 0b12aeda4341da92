WITH lags AS (
    SELECT time_bucket(INTERVAL 5 HOUR, request_time, TIMESTAMP '2020-01-01') AS interval_start,
           interval_start + INTERVAL 5 HOUR AS interval_end, interval_end + INTERVAL '3 hours 1 second' AS due_time,
           delivered_at, floor((epoch_us(delivered_at) - epoch_us(request_time)) / 1e6)::BIGINT AS seconds
    FROM requests WHERE request_time IS NOT NULL
)
SELECT interval_start, interval_end, due_time, count(*) AS requests,
       count(*) FILTER (delivered_at <= due_time) AS on_time,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(seconds))[(99 * count(*) + 99) // 100] AS p99_lag, max(seconds) AS max_lag
FROM lags GROUP BY ALL

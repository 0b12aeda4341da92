WITH judged AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'malformed'
                   WHEN request_time IS NULL THEN 'unreadable_time'
                   WHEN bytessent IS NULL AND bytes_token != '-' THEN 'bad_bytes'
                   WHEN is_direct AND bits IS NULL THEN 'bad_address'
                   ELSE 'sound' END AS heading
    FROM file_requests LEFT JOIN addresses ON text = remoteip
)
SELECT log_date, count(DISTINCT log_file) AS n_files, count(*) AS n_lines,
       count(*) - count(DISTINCT line) AS repeated_lines, count(*) FILTER (heading = 'malformed') AS malformed,
       count(*) FILTER (heading = 'unreadable_time') AS unreadable_time,
       count(*) FILTER (heading = 'bad_bytes') AS bad_bytes, count(*) FILTER (heading = 'bad_address') AS bad_address,
       count(*) FILTER (heading = 'sound') AS sound
FROM judged GROUP BY ALL

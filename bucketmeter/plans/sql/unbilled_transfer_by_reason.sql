SELECT log_date,
       CASE WHEN request_time IS NULL THEN 'unreadable_time'
            WHEN key IS NULL OR key = '-' THEN 'no_key'
            WHEN workspace IS NULL THEN 'no_owner'
            WHEN NOT is_direct THEN 'not_direct'
            WHEN request_time NOT BETWEEN log_date - INTERVAL 1 DAY AND log_date + INTERVAL 1 DAY THEN 'misfiled'
            ELSE 'billable' END AS reason,
       count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM requests LEFT JOIN workspaces ON starts_with(key, workspace || '/') GROUP BY ALL

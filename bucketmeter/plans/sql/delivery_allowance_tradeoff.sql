WITH taken AS (SELECT * FROM owned_requests WHERE request_time IS NOT NULL)
SELECT allowance_hours, count(workspace) AS missed_requests,
       coalesce(sum(bytes) FILTER (is_direct), 0)::BIGINT AS missed_bytes,
       count(DISTINCT workspace) AS affected_workspaces,
       count(workspace) / greatest((SELECT count(*) FROM taken), 1) AS missed_share
FROM (SELECT unnest([0, 1, 2, 3, 6, 12, 24, 48, 96]) AS allowance_hours)
LEFT JOIN taken ON delivered_at > request_time::DATE + INTERVAL '1 day 1 second' + to_hours(allowance_hours)
GROUP BY allowance_hours

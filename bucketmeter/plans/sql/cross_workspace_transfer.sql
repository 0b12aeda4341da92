WITH direct AS (SELECT *, sum(bytes) OVER (PARTITION BY workspace) AS owner_bytes FROM owned_requests WHERE is_direct)
SELECT direct.workspace AS owner_workspace, targets.workspace AS caller_workspace, count(*) AS requests,
       sum(bytes)::BIGINT AS bytes, sum(bytes) / nullif(max(owner_bytes), 0) AS owner_share
FROM direct JOIN targets ON access_point_name = regexp_extract(accesspointarn, '(?s)/(.*)', 1)
WHERE direct.workspace != targets.workspace GROUP BY ALL

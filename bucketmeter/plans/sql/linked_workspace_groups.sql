WITH RECURSIVE writers AS (
    SELECT DISTINCT workspace, requester
    FROM owned_requests WHERE is_successful AND operation = 'REST.PUT.OBJECT' AND requester != '-'
),
reachable(workspace, other) AS (
    SELECT workspace, workspace FROM workspaces
    UNION
    SELECT reachable.workspace, b.workspace
    FROM reachable JOIN writers AS a ON a.workspace = other JOIN writers AS b USING (requester)
),
sent AS (SELECT workspace AS other, sum(bytes) AS bytes FROM owned_requests WHERE is_direct GROUP BY ALL)
SELECT workspace, min(other) AS group_id, count(*) AS group_size, coalesce(sum(bytes), 0)::BIGINT AS group_bytes
FROM reachable LEFT JOIN sent USING (other) GROUP BY ALL

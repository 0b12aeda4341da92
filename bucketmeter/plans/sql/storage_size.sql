SELECT workspace, snapshot_time, coalesce(sum(size), 0)::BIGINT AS bytes, coalesce(sum(size), 0) / 2 ** 30 AS gib
FROM (FROM workspaces, snapshots) LEFT JOIN charged_inventory USING (workspace, snapshot_time) GROUP BY ALL

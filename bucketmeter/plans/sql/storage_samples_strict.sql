WITH sizes AS (
    SELECT workspace, grid.snapshot_time, sum(bytes) AS bytes
    FROM (FROM strict_workspaces, snapshots) AS grid
    LEFT JOIN inventory ON inventory.snapshot_time = grid.snapshot_time AND bucket = 'tenant-store'
                       AND starts_with(key, workspace || '/')
    GROUP BY ALL
),
-- include shared_sampling
SELECT * FROM rate_samples

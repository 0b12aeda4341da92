WITH sizes AS (
    SELECT workspace, TIMESTAMP '2025-04-01 03:00:01.25' AS snapshot_time, sum(bytes) AS bytes
    FROM workspaces LEFT JOIN charged_objects USING (workspace) GROUP BY ALL
),
-- include shared_sampling
SELECT * FROM rate_samples

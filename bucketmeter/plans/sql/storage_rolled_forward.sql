WITH changes AS (
    SELECT key, TIMESTAMP '-infinity' AS changed_at, false AS is_removal, bytes
    FROM inventory JOIN snapshots USING (snapshot_time) WHERE snapshot_number = 1 AND bucket = 'tenant-store'
    UNION ALL
    SELECT plain, request_time, operation IN ('REST.DELETE.OBJECT', 'S3.EXPIRE.OBJECT'), coalesce(objectsize, 0)
    FROM requests JOIN decoded ON text = key
    WHERE bucket = 'tenant-store' AND request_time > (SELECT min(snapshot_time) FROM snapshots)
      AND (operation = 'S3.EXPIRE.OBJECT'
           OR is_successful AND operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.DELETE.OBJECT'))
),
states AS (
    SELECT * FROM changes JOIN workspaces ON starts_with(key, workspace || '/') JOIN days ON changed_at < closes
    QUALIFY row_number() OVER (PARTITION BY key, usage_date ORDER BY changed_at DESC, is_removal DESC, bytes DESC) = 1
)
SELECT workspace, usage_date, count(key) AS n_objects, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM (FROM workspaces, days) LEFT JOIN (FROM states WHERE NOT is_removal) USING (workspace, usage_date) GROUP BY ALL

WITH judged AS (
    SELECT *, (last_modified IS NULL OR last_modified < snapshot_time - INTERVAL 30 DAY) AND NOT EXISTS (
               SELECT 1 FROM requests AS r JOIN decoded ON text = r.key
               WHERE is_read AND r.bucket = o.bucket AND plain = o.key
                 AND request_time BETWEEN o.snapshot_time - INTERVAL 30 DAY AND o.snapshot_time) AS is_cold
    FROM owned_inventory AS o WHERE snapshot_time = (SELECT max(snapshot_time) FROM snapshots)
)
SELECT workspace, coalesce(storage_class, 'UNKNOWN') AS storage_class, count(*) AS n_objects,
       sum(bytes)::BIGINT AS bytes, count(*) FILTER (is_cold) AS cold_objects,
       sum(if(is_cold, bytes, 0))::BIGINT AS cold_bytes
FROM judged GROUP BY ALL
